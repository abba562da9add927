import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from oddhours.llm.kneser_ney import (
    DISCOUNT,
    build_models,
    extract_char_ngrams,
    count_ngrams,
)
from oddhours.llm.language import identify_languages, train_language_models
from oddhours.llm.queries import language_predictions
from oddhours.llm.tables import read_table
from oddhours.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)

# Alphabets for two synthetic languages.
NORTH, SOUTH = "aekstn", "aeolmn"


def reference_ngrams(text):
    padded = "   " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / (2**15 - 1)
    lower_order_prob = reference_probability(
        Counter(higher_order_ngram[1:] for higher_order_ngram in counts), ngram[1:]
    )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    return (
        (
            max(counts[ngram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def train_model(spark, texts, max_ngrams):
    counts_df = count_ngrams(
        table(spark, "label long, text string", [(0, text) for text in texts])
    )
    return build_models(counts_df, max_ngrams, materialize)[0]


def test_probabilities_match_reference_kneser_ney(spark):
    texts = [random_text(seed, 60, NORTH).title() for seed in range(5)]
    unseen_text = f"{random_text(9, 8, NORTH)}, 12 zébra!"
    counts = Counter(ngram for text in texts for ngram in reference_ngrams(text))
    expected = [
        -math.log2(reference_probability(counts, ngram))
        for ngram in reference_ngrams(unseen_text)
    ]
    assert train_model(spark, texts, 10**6).surprisal(
        extract_char_ngrams(pa.array([unseen_text]))[0]
    ) == pytest.approx(expected)


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    model = train_model(spark, [random_text(1, 2000, NORTH)], 400)
    assert 100 < len(model.discounted.hashes) <= 400
    for ngram in extract_char_ngrams(pa.array([random_text(2, 3, NORTH)]))[0]:
        assert np.exp2(
            -model.surprisal((ngram >> 15 << 15) + np.arange(1, 2**15))
        ).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions_df = language_predictions(spark, sample_dir).filter("held_out")
    rows = collect_sorted_by_id(
        predictions_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    )
    assert sum(row["lang_pred"] == row["lang"] for row in rows) > 0.98 * len(rows) > 250
    assert sum(row["rejected"] for row in rows) < 0.05 * len(rows)


def test_unknown_languages_are_rejected_and_non_alphabetic_texts_are_undetermined(
    spark,
):
    rows = [
        (random_text(seed, 20 + seed, alphabet), name)
        for seed in range(150)
        for name, alphabet in (("n", NORTH), ("s", SOUTH))
    ]
    rows += [
        rows[0],
        (None, "n"),
        ("123", "digits"),
        (random_text(1, 500, "xyzuvw"), None),
    ]
    models = train_language_models(
        with_conflicting_columns(
            table(spark, "text string, lang string", rows), "label"
        )
    )
    assert [model.name for model in models] == ["n", "s"]

    mostly_south_text = (
        f"{random_text(200, 2000, NORTH)} {random_text(201, 60_000, SOUTH)}"
    )
    texts = [
        random_text(202, 50, NORTH),
        random_text(203, 50, "xyzuvw"),
        mostly_south_text,
        *EDGE_CASE_TEXTS,
    ]
    known_row, unknown_row, long_row, *edge_case_rows = collect_sorted_by_id(
        identify_languages(
            with_conflicting_columns(make_documents(spark, texts), "score"), models
        )
    )
    assert (
        known_row["lang_pred"] == "n"
        and known_row["score"] > 0.9
        and not known_row["rejected"]
    )
    assert (
        unknown_row["lang_pred"] in "ns"
        and unknown_row["score"] < 0.1
        and unknown_row["rejected"]
    )
    assert long_row["lang_pred"] == "s"
    for row in edge_case_rows:
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        ) and 0 <= row["score"] <= 1
    assert identify_languages(make_documents(spark, []), models).count() == 0


def test_breaks_ties_by_language_name(spark):
    identical_models = train_language_models(
        table(
            spark,
            "text string, lang string",
            [("same words", "b"), ("same words", "a")],
        )
    )
    assert identify_languages(make_documents(spark, ["same"]), identical_models).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)


def test_language_is_undetermined_without_training_data(spark):
    models = train_language_models(table(spark, "text string, lang string", []))
    assert identify_languages(make_documents(spark, ["words"]), models).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
