"""Tests for source mixing against iteratively computed targets, and for its fair queuing guarantees."""

from collections import Counter
from itertools import accumulate, cycle

from meterlake.llm import jobs
from meterlake.llm.mixing import MixRecipe, mix_documents, plan_mix, named_weights
from tests.comparison import assert_same_rows
from tests.llm.builders import documents, split_words

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def expected_source_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped_targets := {
                name: 2 * sizes[name]
                for name in shares
                if shares[name] > 2 * sizes[name]
            }
        ):
            return targets | shares
        targets, remaining_budget = targets | capped_targets, remaining_budget - sum(
            capped_targets.values()
        )
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }


def assert_matches_training_mix(plan, rows):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = expected_source_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    for row in plan:
        assert row.taken == row.copies * row.size and row.copies <= 2
        sampled_sizes[row.source] += row.taken
    max_doc_size = max(row.size for row in plan)
    assert 0 <= 1.5 * sizes.total() - sampled_sizes.total() < max_doc_size
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_size
        for source, target in targets.items()
    )


def test_handles_edge_case_rows_and_skewed_sources(spark):
    sources = ["big"] * 6 + ["Z", "é", "￿", "😀", "", None]
    rows = [(n, "w " * (1 + n % 11), sources[n % 12]) for n in range(600)]
    rows += [
        (700, None, "silent"),
        (701, " ", "big"),
        (None, "a b c", "Z"),
        (702, "w " * 30, "tiny"),
        rows[0],
    ]
    plan = plan_mix(
        documents(spark, rows, DOCUMENT_SCHEMA), jobs.TRAINING_MIX
    ).collect()
    assert_matches_training_mix(plan, rows)
    assert_same_rows(
        plan_mix(
            documents(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(5),
            jobs.TRAINING_MIX,
        ),
        plan,
    )


def test_every_prefix_of_mix_matches_target_proportions(spark):
    rows = [(n, "w " * (1 + n % 5), "abc"[n % 3]) for n in range(900)] + [
        (900, "w " * 300_000, "c")
    ]
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)
    recipe = MixRecipe(named_weights({"a": 3, "b": 1}), 0.005, max_epochs=2)
    mixed_df = mix_documents(docs_df, recipe, offset_column="offset")
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    sorted_rows = mixed_df.orderBy("offset").collect()
    sizes = [len(split_words(row.text)) for row in sorted_rows]
    assert [row.offset for row in sorted_rows] == [0, *accumulate(sizes[:-1])]
    cumulative_a = accumulate(
        size * (row.source == "a") for size, row in zip(sizes, sorted_rows, strict=True)
    )
    assert all(
        abs(total_a - 0.75 * total) <= 5
        for total_a, total in zip(cumulative_a, accumulate(sizes), strict=True)
    )
    first_epoch = [row.doc_id for row in sorted_rows if row.source == "a"][:300]
    assert first_epoch != sorted(first_epoch) == list(range(0, 900, 3))
    assert {row.source for row in sorted_rows} == {"a", "b"}


def test_oversized_budget_selects_all_documents_for_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c", None)], DOCUMENT_SCHEMA)
    plan_df = plan_mix(
        docs_df,
        MixRecipe(named_weights({None: 9}, default=1), budget_share=10, max_epochs=3),
    )
    assert_same_rows(
        plan_df.select("doc_id", "target", "taken"), [(1, 6.0, 6), (2, 3.0, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(documents(spark, [], DOCUMENT_SCHEMA), jobs.TRAINING_MIX).collect()
        == []
    )


def test_job_matches_training_mix_recipe(spark, small_dir):
    rows = (
        jobs.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_matches_training_mix(jobs.source_mix(spark, small_dir).collect(), rows)
