"""Test that mixes meet their targets, nest across budgets and do not depend on partitioning."""

from collections import Counter
from fractions import Fraction

from tests.comparison import collect_sorted_rows
from tillwatch.llm.mixing import (
    apply_mix,
    capped_targets,
    plan_mix,
    with_copy_counts,
    word_count,
)

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long"


def test_word_count_splits_only_on_ascii_whitespace(table):
    texts = [None, "", " \t\r\n", "a\u000bb\u000cc", "a b\u0085c", "word " * 100_000]
    counts_df = table(enumerate(texts), "n long, text string").select(
        "n", word_count("text")
    )
    assert [count for _, count in collect_sorted_rows(counts_df)] == [
        0,
        0,
        0,
        3,
        1,
        100_000,
    ]


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 45, "c": 100, "d": 0, None: 45}
    weights = {"a": 3, "b": 2, "c": 1, "d": 9}
    targets = capped_targets(sizes, weights, Fraction(200), max_passes=2)
    assert targets == {"a": 20, "b": 90, "c": 90, "d": 0, None: 0}
    assert (
        sum(capped_targets(sizes, weights, Fraction(999), max_passes=2).values()) == 310
    )


def test_mixes_meet_targets_within_half_a_document_and_nest_across_budgets(spark):
    # The large source has many documents per bucket, so its boundary bucket must be refined.
    source = "CASE WHEN id < 40000 THEN 'hot' WHEN id < 50000 THEN 'é' WHEN id < 50050 THEN 'Z' END"
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", f"{source} AS source", "id % 21 AS size"
    )
    budgets, seen_sources = (0.1, 0.6, 1.5), []

    def get_weights(sources):
        seen_sources.extend(sources)
        return dict(zip(sources, (3, 1, 2, 3)))

    plan = plan_mix(docs, "size", get_weights, budgets, max_passes=2)
    assert seen_sources == ["Z", "hot", "é", None]
    repartitioned_plan = plan_mix(
        docs.repartition(5), "size", get_weights, budgets, max_passes=2
    )
    assert collect_sorted_rows(repartitioned_plan) == collect_sorted_rows(plan)
    previous_copies = 0
    for budget in budgets:
        mixed_df = with_copy_counts(docs, plan, budget).orderBy("doc_id")
        mix = mixed_df.select("source", "size", "mix.*").toPandas()
        targets = mix.groupby("source", dropna=False).target.first()
        sampled_sizes = (
            (mix["size"] * mix.copies).groupby(mix.source, dropna=False).sum()
        )
        assert (sampled_sizes - targets).abs().max() <= 10
        assert round(targets.sum()) == round(budget * mix["size"].sum())
        assert (mix.copies >= previous_copies).all() and mix.copies.max() <= 2
        previous_copies = mix.copies


def test_edge_case_rows_are_upsampled_unchanged_without_shuffle(table):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (None, "a", None),
        (2, None, 8),
        (3, "b", 9),
        (4, "c", -1),
    ]
    docs = table(rows, SIZED_DOCUMENTS_SCHEMA, ["mix", "row", "document", "position"])
    plan = plan_mix(docs, "size", {"a": 1, None: 1, "c": 1}, [9], max_passes=2)
    mixed_df = apply_mix(docs, plan, 9)
    assert mixed_df.columns == docs.columns
    assert Counter(
        collect_sorted_rows(mixed_df, "doc_id", "source", "size")
    ) == Counter(rows[:4] * 2)
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in physical_plan and "Sort" not in physical_plan


def test_empty_input(table):
    docs = table([], SIZED_DOCUMENTS_SCHEMA)
    assert apply_mix(docs, plan_mix(docs, "size", {}), 1).collect() == []
