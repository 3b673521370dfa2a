"""Source mixing to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative word count through that document, divided by the source's target. Sorting all queues together by
finish time interleaves the sources evenly, so every prefix of the result has the target proportions. The result
is truncated at the word budget. Running totals are computed over range partitions, so they scale to any size and
number of sources.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.support.documents import (
    document_key,
    select_documents_by_key,
    text_or_empty,
    word_count,
)
from meterlake.llm.support.scratch import stored
from meterlake.operators.ordering import (
    GROUP_TOTAL,
    RUNNING_TOTAL,
    with_row_number,
    with_running_total,
)

Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Deal out the weights of ``cycle`` again and again to the sources in code-point order, null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources, [], [F.col("source").asc_nulls_last()], "number"
        )
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("number") - 1) % len(weights)).cast("int")
        ]
        return numbered.withColumn("weight", weight).drop("number")

    return add_weights


@dataclass(frozen=True)
class MixRecipe:
    """Mix configuration: source weighting, budget as a multiple of the corpus size, and maximum epochs."""

    weighting: Weighting
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget_share must not be negative and max_epochs must be at least 1"
            )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess.

    Uses water-filling: sources reach their cap in order of size per weight. For each source, assume all earlier
    ones are capped and compute the remaining words per unit of weight; the water level is the maximum of these.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    sort_keys = [size / weight, F.col("source")]
    prefix_sums = with_running_total(sources.where(weight > 0), [], sort_keys, size)
    prefix_sums = prefix_sums.select(
        *sources.columns, ((F.col(RUNNING_TOTAL) - size) * max_epochs).alias("spent")
    )
    suffix_sums = with_running_total(
        prefix_sums, [], [key.desc() for key in sort_keys], weight
    )
    words_per_weight = (
        suffix_sums.agg(
            F.max((budget - F.col("spent")) / F.col(RUNNING_TOTAL))
        ).first()[0]
        or 0.0
    )
    target = F.when(
        weight > 0,
        F.least(weight * words_per_weight, (size * max_epochs).cast("double")),
    ).otherwise(0.0)
    return sources.withColumn("target", target)


def _add_sizes_and_targets(
    documents: DataFrame, recipe: MixRecipe
) -> tuple[DataFrame, float]:
    """Return each input row's word count, source size and source target, along with the total word budget."""
    rows = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            document_key().alias("document"),
            "source",
            word_count(text_or_empty()).alias("size"),
        )
    )
    source_sizes = stored(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    budget = float(
        recipe.budget_share * (source_sizes.agg(F.sum("source_size")).first()[0] or 0)
    )
    targets = _with_targets(
        stored(recipe.weighting(source_sizes)), budget, recipe.max_epochs
    )
    targets = stored(
        targets.select(F.col("source").alias("queue"), "source_size", "target")
    )
    return (
        stored(
            rows.join(targets, F.col("source").eqNullSafe(F.col("queue"))).drop("queue")
        ),
        budget,
    )


def _sample_occurrences(rows: DataFrame, budget: float, recipe: MixRecipe) -> DataFrame:
    """Return one row per document occurrence in the mix, with the number of preceding words as ``mix_offset``."""
    epochs = F.explode(F.sequence(F.lit(1), F.lit(recipe.max_epochs)))
    candidates = rows.where((F.col("size") > 0) & (F.col("target") > 0)).withColumn(
        "epoch", epochs
    )
    sort_keys = [
        "epoch",
        F.xxhash64(F.lit(recipe.seed), "epoch", "document"),
        "document",
        "row",
    ]
    schedule = with_running_total(candidates, ["source"], sort_keys, F.col("size"))
    schedule = schedule.select(
        "row",
        "document",
        "source",
        "size",
        (F.col(RUNNING_TOTAL) / F.col("target")).alias("finish"),
    )
    interleaved = with_running_total(
        stored(schedule), [], ["finish", "source"], F.col("size")
    )
    return (
        interleaved.where(F.col(RUNNING_TOTAL) <= budget)
        .withColumn("mix_offset", F.col(RUNNING_TOTAL) - F.col("size"))
        .drop(RUNNING_TOTAL, GROUP_TOTAL)
    )


def plan_mix(documents: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute how many times each row of ``documents`` (``doc_id``, ``text``, ``source``) is sampled into the mix.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``,
    ``taken`` (words sampled), ``source`` and ``copies``. Documents are never split, so a source can miss its target
    by about one document. Null is treated as a separate source. Texts without words and sources with non-positive
    weight are never sampled. Duplicate rows are queued separately; ties in finish time are broken by source name.
    The result depends on the seed but not on the partitioning. Empty input returns no rows.
    """
    rows, budget = _add_sizes_and_targets(documents, recipe)
    sample_counts = _sample_occurrences(rows, budget, recipe).groupBy("row").count()
    copies = F.coalesce("count", F.lit(0))
    return rows.join(sample_counts, "row", "left").select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def mix_documents(
    documents: DataFrame, recipe: MixRecipe, offset_column: str | None = None
) -> DataFrame:
    """Return the rows sampled by :func:`plan_mix`, with all their columns, once per copy.

    If set, ``offset_column`` holds the number of words preceding each row; sort by it to read the mix in order.
    """
    rows, budget = _add_sizes_and_targets(documents, recipe)
    offsets = [F.col("mix_offset").alias(offset_column)] if offset_column else []
    return select_documents_by_key(
        documents,
        _sample_occurrences(rows, budget, recipe).select("document", *offsets),
    )
