from collections import Counter
from fractions import Fraction
from functools import partial

import pytest

from oddhours.llm.mixing import (
    MixConfig,
    allocate_budget,
    mix_documents,
    weights_in_turn,
)
from oddhours.llm.queries import MIX_CONFIG, source_mix
from oddhours.session import setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    is_native,
    random_text,
    split_words,
    table,
    with_conflicting_columns,
)

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def totals(rows, value_fn):
    sums_by_source = Counter()
    for row in rows:
        sums_by_source[row["source"]] += value_fn(row) or 0
    return sums_by_source


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_exact_budgets(rows):
    sizes = totals(rows, lambda row: row["size"])
    allocations = totals(rows, lambda row: row["taken"])
    targets = compute_redistributed_targets(sizes)
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 2 * (row["size"] or 0)
    assert all(
        abs(allocations[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        max(
            totals(
                rows, lambda row: row["size"] and row["taken"] % row["size"] > 0
            ).values()
        )
        == 1
    )


def test_sample_mix_meets_budgets_without_python_udfs(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    assert_exact_budgets(collect_sorted_by_id(mix_df))
    assert is_native(mix_df)


def test_edge_case_sources_meet_budgets_regardless_of_partitioning(spark):
    sources = ["hot"] * 6 + [None, None, "", "Z", "é", "\uffff", "😀", "😀"]
    rows = [(n, sources[n % len(sources)], n * 37 % 101) for n in range(700)]
    rows += [
        (700, "hollow", 0),
        (701, "hot", None),
        (702, "tiny", 1),
        (None, "hot", 9),
        rows[5],
        rows[5],
    ]
    sized_docs_df = with_conflicting_columns(
        table(spark, SIZED_DOCS_SCHEMA, rows), "taken", "key", "slice", "offset"
    )
    allocated_rows = collect_sorted_by_id(allocate_budget(sized_docs_df, MIX_CONFIG))
    assert_exact_budgets(allocated_rows)
    assert len(allocated_rows) == len(rows) and allocated_rows[0]["key"] == "mine"
    with setting(spark, "spark.sql.shuffle.partitions", "17"):
        repartitioned_rows = collect_sorted_by_id(
            allocate_budget(sized_docs_df.repartition(5), MIX_CONFIG)
        )
    assert sorted(map(repr, repartitioned_rows)) == sorted(map(repr, allocated_rows))


def test_mixed_word_counts_match_budgets_exactly(spark):
    texts = (
        [random_text(n, 10 + n).replace("a ", "a\n ") for n in range(40)]
        + EDGE_CASE_TEXTS
        + [random_text(0, 30_000)]
    )
    docs_df = table(
        spark,
        "doc_id long, text string, source string",
        [(n, text, "abc"[n % 3]) for n, text in enumerate(texts)],
    )
    sizes = totals(
        collect_sorted_by_id(docs_df), lambda row: len(split_words(row["text"]))
    )
    weights_df = table(spark, "source string, weight int", [("a", 1), ("b", 1)])
    mixed_rows = collect_sorted_by_id(
        mix_documents(
            with_conflicting_columns(docs_df, "size", "epoch"),
            MixConfig(lambda _: weights_df, share=0.5, max_epochs=3),
        )
    )
    expected = {"a": (sizes.total() + 1) // 2 - 3 * sizes["b"], "b": 3 * sizes["b"]}
    assert totals(mixed_rows, lambda row: len(split_words(row["text"]))) == expected
    assert all(
        texts[row["doc_id"]].startswith(row["text"]) and row["size"] == "mine"
        for row in mixed_rows
    )
    assert sum(row["was_cut"] for row in mixed_rows) == 1 and {
        row["epoch"] for row in mixed_rows
    } == {0, 1, 2}


def test_allocation_is_capped_at_max_epochs_for_small_corpus(spark):
    large_budget_config = MixConfig(
        partial(weights_in_turn, cycle=[1]), share=10, max_epochs=2
    )
    assert [
        row["taken"]
        for row in collect_sorted_by_id(
            allocate_budget(
                table(spark, SIZED_DOCS_SCHEMA, [(1, "a", 5), (2, "b", 7)]),
                large_budget_config,
            )
        )
    ] == [10, 14]
    assert (
        allocate_budget(
            table(spark, SIZED_DOCS_SCHEMA, []), large_budget_config
        ).count()
        == 0
    )
