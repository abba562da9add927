from statistics import mean

import pytest
from pyspark.sql.functions import col

from oddhours.llm.fingerprints import Fingerprinter, add_fingerprints, as_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    is_native,
    random_text,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "fingerprinter",
    [Fingerprinter(), Fingerprinter(bins=256, bits=1), Fingerprinter(bins=64, bits=32)],
)
def test_estimates_jaccard_similarity_for_short_and_long_texts(spark, fingerprinter):
    # Each case is (shingles per text, shingles unique to each text). Short texts leave most bins empty.
    cases = [(4, 1), (20, 10), (600, 60), (1, 1), (300, 300)]
    rows = []
    for case_id, (num_shingles, num_unique) in enumerate(cases):
        for seed in range(40):
            words = random_text(seed, num_shingles + num_unique + 4).split()
            rows.append(
                (
                    case_id,
                    " ".join(words[: num_shingles + 4]),
                    " ".join(words[num_unique:]),
                )
            )
    similarity = fingerprinter.likeness(
        *(fingerprinter.fingerprint(col(column)) for column in "ab")
    )
    estimates = (
        table(spark, "shape int, a string, b string", rows)
        .select("shape", similarity)
        .collect()
    )
    for case_id, (num_shingles, num_unique) in enumerate(cases):
        errors = [
            estimate - (num_shingles - num_unique) / (num_shingles + num_unique)
            for row_case_id, estimate in estimates
            if row_case_id == case_id
        ]
        assert abs(mean(errors)) < 0.04 and mean(map(abs, errors)) < 0.07


def test_fingerprints_match_only_for_equal_texts(spark):
    long_text = random_text(1, 50_000)
    docs_df = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            long_text,
            long_text[: len(long_text) // 2] + random_text(2, 25_000),
        ],
    )
    fingerprinted_df = add_fingerprints(
        with_conflicting_columns(docs_df.union(docs_df), "fingerprint")
    )
    fingerprints = [
        row["hex"]
        for row in collect_sorted_by_id(
            fingerprinted_df.select("doc_id", as_hex(col("fingerprint")).alias("hex"))
        )
    ]
    assert fingerprints[::2] == fingerprints[1::2] and set(map(len, fingerprints)) == {
        128
    }
    assert len(set(fingerprints[:6])) == 1 and len(set(fingerprints)) == len(
        EDGE_CASE_TEXTS
    )
    assert (
        is_native(fingerprinted_df) and add_fingerprints(docs_df.limit(0)).count() == 0
    )


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        Fingerprinter(bins=100)
