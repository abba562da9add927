import random

from oddhours.llm.quality import QualityRule, apply_rules
from oddhours.llm.queries import quality_verdicts
from oddhours.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    is_native,
    get_executed_plan,
    random_text,
    run_statement,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal


def random_sentences(seed, count):
    return "\n".join(
        f"The {random_text(seed + n, 3)} of {random_text(-seed - n - 10**6, 4)}."
        for n in range(count)
    )


def test_counts_match_reference_sql_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "a\n"], [9, 9, 1, 1], k=length))
        for length in range(6, 120)
    ]
    docs = make_documents(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "w " * 8,
            "w " * 9,
            f"{random_text(1, 30_000)} {random_text(1, 50)}",
        ],
    )
    expected = run_statement("quality_counts", documents=docs).drop_columns(
        "base_failed"
    )
    assert_tables_equal(
        apply_rules(with_conflicting_columns(docs, "n_words", "kept")).select(
            expected.column_names
        ),
        expected,
    )


def test_sample_matches_reference_sql_and_labels_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    verdicts = quality_verdicts(spark, sample_dir)
    expected = run_statement(
        "quality_counts", documents=read_table(spark, sample_dir, "documents")
    )
    assert_tables_equal(verdicts.select(expected.column_names), expected)
    assert is_native(verdicts) and "Exchange" not in get_executed_plan(verdicts)
    labelled_rows = collect_sorted_by_id(
        verdicts.join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    assert not any(row["kept"] for row in labelled_rows if row["base_failed"])
    label_matches = [
        row["kept"] == row["quality"] for row in labelled_rows if not row["base_failed"]
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)


def test_each_failed_rule_is_reported_by_name(spark):
    valid_text = random_sentences(1, 10)
    cases = {
        valid_text: [],
        random_sentences(1, 2): ["too_short"],
        f"{valid_text} {valid_text}".replace("\n", " "): ["repetitive"],
        valid_text + " " + "x" * 1000: ["odd_word_length"],
        valid_text.replace(".", "##"): ["many_symbols"],
        random_text(1, 100): ["few_stop_words"],
        "".join(f"{line}\nclick here\n" for line in valid_text.splitlines()): [
            "repeated_lines"
        ],
        valid_text.replace(" ", "\n")
        .replace("The\n", "The ")
        .replace("of\n", "of "): ["short_lines"],
        None: ["too_short"],
    }
    rows = collect_sorted_by_id(apply_rules(make_documents(spark, cases)))
    assert [(row["failed_rules"], row["kept"]) for row in rows] == [
        (failures, not failures) for failures in cases.values()
    ]


def test_threshold_is_inclusive_and_duplicate_rows_are_preserved(spark):
    docs = make_documents(spark, ["# " * 29 + "w " * 71, "# " * 30 + "w " * 70])
    rules = [QualityRule("symbols", "n_symbols", per="n_words", most=0.29)]
    assert [
        row["kept"]
        for row in collect_sorted_by_id(apply_rules(docs.union(docs), rules))
    ] == [True, True, False, False]
    assert apply_rules(docs.limit(0), rules=[]).count() == 0
