"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from oddhours.llm.queries import PACKING_TOKENIZER
from oddhours.llm.tables import SCHEMAS
from oddhours.llm.vocabularies import vocabulary_path
from oddhours.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    mutate_text,
    random_text,
    split_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal

PASSAGE = random_text(900, 90)
TOXIC = {
    n: f"{random_text(n, 20)} snarbit {random_text(-n - 1000, 20)} snarbit {random_text(n + 500, 5)}"
    for n in range(20)
}
CLEAN = (
    {n: random_text(n, 60) for n in range(20, 120)}
    | {120: random_text(120, 5000)}
    | dict(enumerate(EDGE_CASE_TEXTS, 130))
)
DUPLICATES = {200: CLEAN[20], 201: mutate_text(CLEAN[120], 20, 0)}
SHARED_PASSAGE_DOCS = {
    300: f"first<{PASSAGE}>{random_text(300, 80)}",
    301: f"{random_text(301, 80)}[{PASSAGE}]last",
}


def write_corpus(spark, folder, texts_by_id):
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], len(text or ""))
        for doc_id, text in texts_by_id.items()
    ]
    docs_df = with_conflicting_columns(
        table(spark, SCHEMAS["documents"], rows + rows[25:26]),
        "was_cut",
        "score",
        "size",
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    table(
        spark,
        SCHEMAS["labels"],
        [(doc_id, None, int(doc_id in TOXIC)) for doc_id in texts_by_id if doc_id > 2],
    ).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        TOXIC | CLEAN | DUPLICATES | SHARED_PASSAGE_DOCS,
    )


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, corpus_dir))
    return stage_outputs


def collect_texts(docs_df):
    assert (
        docs_df.schema
        == docs_df.sparkSession.createDataFrame([], SCHEMAS["documents"]).schema
    )
    rows = collect_sorted_by_id(docs_df)
    assert all(row["n_chars"] == len(row["text"] or "") for row in rows)
    return [(row["doc_id"], row["text"]) for row in rows]


def test_each_filter_removes_only_targeted_content(results):
    assert collect_texts(results["toxicity"]) == sorted(
        [*(CLEAN | DUPLICATES | SHARED_PASSAGE_DOCS).items(), (25, CLEAN[25])]
    )
    assert collect_texts(results["near_dedup"]) == sorted(
        (CLEAN | SHARED_PASSAGE_DOCS).items()
    )
    trimmed_texts = {
        doc_id: text.replace(PASSAGE, "")
        for doc_id, text in SHARED_PASSAGE_DOCS.items()
    }
    assert collect_texts(results["suffix_array_dedup"]) == sorted(
        (CLEAN | trimmed_texts).items()
    )


def test_mixing_upsamples_by_50_percent_and_packing_preserves_all_tokens(results):
    deduplicated_texts = collect_texts(results["suffix_array_dedup"])
    mixed_texts = collect_texts(results["mixing"])
    word_counts = [
        sum(len(split_words(text)) for _, text in texts)
        for texts in (deduplicated_texts, mixed_texts)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2)
    tokenizer = Tokenizer.from_file(str(vocabulary_path(PACKING_TOKENIZER)))
    packed_token_counts = Counter(
        (row["doc_id"], token)
        for row in collect_sorted_by_id(results["packing"])
        for token in np.frombuffer(row["ids"], "<u4")
    )
    assert packed_token_counts == Counter(
        (doc_id, token)
        for doc_id, text in mixed_texts
        for token in [*tokenizer.encode(text).ids, 0]
    )


def test_full_run_matches_stage_by_stage_execution(spark, corpus_dir, results):
    assert_tables_equal(corpus_pipeline.run(spark, corpus_dir), results["packing"])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).count() == 0
