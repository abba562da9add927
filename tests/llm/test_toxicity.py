"""Tests for toxicity scoring. The insults and their obfuscated spellings are made up for these tests."""

import pytest

from oddhours.llm.folding import normalise_phrase
from oddhours.llm.lexicon_learning import learn_lexicon
from oddhours.llm.queries import toxicity_scores
from oddhours.llm.tables import read_table
from oddhours.llm.toxicity import Lexicon, drop_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    mutate_text,
    random_text,
    table,
    with_conflicting_columns,
)

LEXICON = Lexicon(
    {"snarbit": 1, "grob*": 0.5, "utter snarbit": 3},
    frozenset({"snarbit soup", "grobby"}),
    padding_words=0,
)


@pytest.mark.parametrize(
    "spelling",
    [
        "SNARBIT",
        "5n4r817",
        "$n@rb!t",
        "ѕnаrbіt",
        "ｓｎａｒｂｉｔ",
        "snar\u200bbit",
        "(snarbit!)",
        "snarbit$$$",
        "!snarbit",
    ],
)
def test_normalises_obfuscated_spellings(spelling):
    assert normalise_phrase(spelling) == "snarbit"


def test_density_is_whole_term_weight_per_word_excluding_exceptions(spark):
    cases = {
        "Snarbit, 5n4rb1t!": 2 / 2,
        "you utter\n snarbit": 3 / 3,
        "snarbit soup for a snarbit": 1 / 5,
        "unsnarbit snarbits grob grobby": 0,
        "grobling grobbyish": 1 / 2,
        "ends in snarbit": 1 / 3,
        "soup comes next": 0,
        f"{random_text(1, 199_999, 'aeiklm')} snarbit": 1 / 200_000,
        **dict.fromkeys(EDGE_CASE_TEXTS, 0),
    }
    docs = with_conflicting_columns(make_documents(spark, cases), "score")
    rows = collect_sorted_by_id(score_toxicity(docs, LEXICON))
    assert [row["density"] for row in rows] == pytest.approx(list(cases.values()))
    assert all(
        0 <= row["score"] < 1 and (row["score"] >= 0.5) == (row["density"] >= 0.005)
        for row in rows
    )
    assert drop_toxic(docs.union(docs), LEXICON).count() == 2 * (len(cases) - 5)
    assert drop_toxic(docs.limit(0), LEXICON).count() == 0


def test_learn_lexicon_finds_stems_and_exceptions_despite_near_duplicates(spark):
    def make_filler(seed):
        return random_text(seed, 30, "aeiklm")

    toxic_texts = [
        f"{make_filler(n)} snarbit {make_filler(n + 100)} grob{random_text(n, 1)} {make_filler(n + 200)}"
        for n in range(40)
    ]
    toxic_texts += [mutate_text(toxic_texts[0], 1, seed) for seed in range(60)]
    clean_texts = [
        f"{make_filler(n)} {'snarbit soup' if n % 200 == 0 else ''} {make_filler(-n - 5000)}"
        for n in range(400, 1000)
    ]
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ] + [(0, 1), (None, 1), (700, None), (701, 0)]
    docs = with_conflicting_columns(
        make_documents(spark, [*toxic_texts, *clean_texts, "", None]), "toxic"
    )
    lexicon = learn_lexicon(docs, table(spark, "doc_id long, toxic int", labels))
    assert set(lexicon.weights) == {"snarbit", "grob*"} and lexicon.exceptions == {
        "snarbit soup"
    }


def test_no_documents_are_dropped_without_toxic_training_examples(spark):
    docs = make_documents(spark, ["snarbit", None])
    for labels in ([], [(0, 0)]):
        assert (
            drop_toxic(
                docs,
                learn_lexicon(docs, table(spark, "doc_id long, toxic int", labels)),
            ).count()
            == 2
        )


def test_held_out_predictions_meet_minimum_recall_per_class(spark, large_sample_dir):
    scores = toxicity_scores(spark, large_sample_dir).filter("held_out")
    rows = collect_sorted_by_id(
        scores.join(read_table(spark, large_sample_dir, "labels"), "doc_id")
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        label_matches = [
            row["predicted"] == label for row in rows if row["toxic"] == label
        ]
        assert sum(label_matches) >= min_recall * len(label_matches) > 50
