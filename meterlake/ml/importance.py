"""Permutation feature importance: the increase in model error when each feature is randomly permuted."""

from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import round_half_up
from meterlake.ml.model import BoostedTrees, model_inputs
from meterlake.ml.scoring import predict
from meterlake.ml.swapping import ERROR_INCREASE_SCHEMA, sum_rises
from meterlake.operators.ordering import with_summary_rank
from meterlake.operators.sampling import SAMPLE_KEY, with_sample_key
from meterlake.schemas import FEATURES, TARGET

TOP_FEATURES = 5

_PERMUTATION_GROUP_ROWS = 2_000
_ROWS_PER_TASK = 500_000


def with_donor_features(df: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Return each row once per ``repeat``, with another row's features in the ``donor`` struct.

    Rows are randomly ordered within small random buckets, and each takes the next row's features, wrapping around.
    Each row is therefore a donor and a recipient exactly once per repeat, without a global sort or a join.
    """
    row_count = df.count()
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        row_count * repeats // _ROWS_PER_TASK,
    )
    bucketed_df = (
        with_sample_key(df, seed)
        .withColumn("repeat", F.explode(F.lit(list(range(repeats)))))
        .withColumn("_seat", F.xxhash64(SAMPLE_KEY, "repeat"))
        .withColumn(
            "_circle",
            F.pmod(
                F.xxhash64("_seat"), F.lit(max(1, row_count // _PERMUTATION_GROUP_ROWS))
            ),
        )
        .repartition(num_partitions, "repeat", "_circle")
    )
    window = Window.partitionBy("repeat", "_circle").orderBy("_seat")
    features = F.struct(*FEATURES)
    first_features = F.first(features).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed_df.select(
        *df.columns,
        "repeat",
        F.coalesce(F.lead(features).over(window), first_features).alias("donor"),
    )


def _compute_error_increases(model: Transformer, paired_df: DataFrame) -> DataFrame:
    """Compute ``ERROR_INCREASE_SCHEMA`` rows for any model by scoring one copy of each row per feature."""
    feature_index = F.explode(F.lit(list(range(len(FEATURES)))))
    permuted_cols = {
        name: F.when(F.col("at") == i, F.col("donor")[name]).otherwise(F.col(name))
        for i, name in enumerate(FEATURES)
    }
    permuted_df = (
        predict(model, paired_df, "unshuffled")
        .withColumn("at", feature_index)
        .withColumns(permuted_cols)
    )
    error_increase = F.abs(F.col(TARGET) - F.col("shuffled")) - F.abs(
        F.col(TARGET) - F.col("unshuffled")
    )
    return predict(model, permuted_df.drop("donor"), "shuffled").select(
        "at",
        (F.col("repeat") == 0).cast("bigint").alias("first_repeats"),
        error_increase.isNotNull().cast("bigint").alias("judged"),
        error_increase.alias("rise"),
    )


def _compute_tree_error_increases(
    model: BoostedTrees, paired_df: DataFrame
) -> DataFrame:
    """Compute ``ERROR_INCREASE_SCHEMA`` rows for boosted trees, swapping bins in each task to avoid copying rows."""
    donor = F.struct(
        *(F.col("donor")[name].cast("float").alias(name) for name in FEATURES)
    )
    input_df = paired_df.select(
        F.col(TARGET).cast("double").alias("tip"),
        "repeat",
        F.struct(model_inputs()).alias("own"),
        donor.alias("donor"),
    )
    return input_df.mapInArrow(
        partial(sum_rises, base=model.base, edges=model.edges, trees=model.trees),
        ERROR_INCREASE_SCHEMA,
    )


def compute_permutation_importance(
    model: Transformer, df: DataFrame, repeats: int = 3, seed: int = 42
) -> DataFrame:
    """Rank features by the mean increase in absolute error when their values are permuted across rows.

    All features and repeats are scored in one pass.
    """
    paired_df = with_donor_features(df.select(TARGET, *FEATURES), repeats, seed)
    error_increases_df = (
        _compute_tree_error_increases(model, paired_df)
        if isinstance(model, BoostedTrees)
        else _compute_error_increases(model, paired_df)
    )
    importance_df = (
        error_increases_df.groupBy("at")
        .agg(
            F.get(F.lit(list(FEATURES)), F.col("at").cast("int")).alias("feature"),
            F.coalesce(F.sum("first_repeats"), F.lit(0)).alias("valid_rows"),
            round_half_up(F.try_divide(F.sum("rise"), F.sum("judged")), 4).alias(
                "importance"
            ),
        )
        .drop("at")
    )
    ranked_df = with_summary_rank(importance_df, F.desc("importance"), "feature")
    return ranked_df.withColumn("is_top", F.col("place") <= TOP_FEATURES)
