from itertools import combinations

import numpy as np
import pytest

from oddhours.llm.components import find_connected_components
from oddhours.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from oddhours.llm.queries import near_duplicate_groups
from oddhours.llm.set_sketch import SetSketch
from oddhours.llm.tables import read_table
from oddhours.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    mutate_text,
    random_text,
    run_statement,
    split_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal


def build_sketches(*sets):
    return SetSketch().sketch(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))


def random_elements(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def brute_force(texts, shingle_size):
    word_lists = [split_words((text or "").encode().lower().decode()) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return list(zip(map(len, shingle_sets), component_ids))


def test_merged_sketches_equal_sketch_of_union():
    small_set = random_elements(1, 3)
    large_set = random_elements(2, 5000)
    left, right, union, empty = build_sketches(
        small_set, large_set, np.concatenate((small_set, large_set)), small_set[:0]
    )
    assert (SetSketch.merge(left, right) == union).all() and not empty.any()


@pytest.mark.parametrize(
    "only_left, shared, only_right",
    [(50, 400, 50), (0, 8, 2), (300, 300, 400), (500, 0, 20)],
)
def test_estimates_are_unbiased_and_candidate_filter_keeps_all_similar_pairs(
    only_left, shared, only_right
):
    unions = [
        random_elements(seed, only_left + shared + only_right) for seed in range(200)
    ]
    left = build_sketches(*(u[: only_left + shared] for u in unions))
    right = build_sketches(*(u[only_left:] for u in unions))
    left_size_fraction = np.full(
        200, (only_left + shared) / (only_left + 2 * shared + only_right)
    )
    comparison = (
        (left > right).sum(axis=1),
        (left < right).sum(axis=1),
        left_size_fraction,
    )
    true_jaccard = shared / len(unions[0])
    estimates = SetSketch().estimate(*comparison)
    assert (
        estimates.mean() == pytest.approx(true_jaccard, abs=0.015)
        and estimates.std() < 0.035
    )
    assert (
        SetSketch().may_reach(0.8, *comparison, risk=1e-6) == (true_jaccard >= 0.8)
    ).all()


@pytest.mark.parametrize("task_links", [0, 1000])
def test_components_are_labeled_by_min_id_regardless_of_merge_strategy(
    spark, task_links
):
    chain = [7, 3, 9, 2, 8, 4, 5, 6, 1]
    edges_df = table(
        spark,
        "a long, b long",
        [*zip(chain, chain[1:]), *((20, leaf) for leaf in range(21, 25))],
    )
    components = find_connected_components(edges_df, materialize, task_links).collect()
    assert sorted(components) == [
        *((n, 1) for n in range(1, 10)),
        *((n, 20) for n in range(20, 25)),
    ]


def test_clusters_near_threshold_match_brute_force_with_small_tiles(spark):
    base_text = random_text(1, 150)
    boilerplate = random_text(2, 100)
    chain_words = random_text(3, 500).split()
    texts = [mutate_text(base_text, 1 + seed % 4, seed) for seed in range(120)]
    texts += [
        f"{boilerplate} {random_text(100 + seed, 10 + seed)}" for seed in range(40)
    ]
    texts += [
        " ".join(chain_words[start : start + 94]) for start in range(400, -1, -10)
    ]
    texts += [
        random_text(4, 20_000),
        mutate_text(random_text(4, 20_000), 100, 0),
        "TWO\twords",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    actual_df = find_near_duplicates(
        make_documents(spark, texts),
        SimilarityConfig(tile_documents=8, tile_shingles=2000),
    )
    expected = brute_force(texts, 5)
    assert 10 < len({component_id for _, component_id in expected[:120]}) < 110
    assert [
        (row["n_shingles"], row["component_id"])
        for row in collect_sorted_by_id(actual_df)
    ] == expected


def test_sample_groups_match_all_pairs_comparison(spark, sample_dir):
    expected = run_statement(
        "near_duplicate_groups", documents=read_table(spark, sample_dir, "documents")
    )
    assert_tables_equal(near_duplicate_groups(spark, sample_dir), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (9, mutate_text(text, 1, 0)),
        (7, other_text),
        (7, "short"),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "variant", "component_id"
    )
    deduplicated_rows = collect_sorted_by_id(drop_near_duplicates(docs_df))
    assert [(row["doc_id"], row["text"]) for row in deduplicated_rows] == [
        (None, text),
        (1, None),
        (2, None),
        (5, text),
        (7, other_text),
    ]
    assert (
        list(deduplicated_rows[0]) == docs_df.columns
        and deduplicated_rows[-1]["variant"] == "mine"
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0
