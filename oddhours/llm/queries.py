"""Queries that apply each corpus operator to a full table. Each takes (spark, data_dir)."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
)

from oddhours.llm.language import identify_languages, train_language_models
from oddhours.llm.lexicon_learning import learn_lexicon
from oddhours.llm.mixing import MixConfig, allocate_budget, weights_in_turn, word_count
from oddhours.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from oddhours.llm.packing import pack_pieces, estimate_num_shards, tokenize_into_pieces
from oddhours.llm.quality import BASE_RULES, apply_rules
from oddhours.llm.repeats import (
    find_repeats,
    retained_fragments,
    strip_repeated_spans,
    union_spans,
)
from oddhours.llm.tables import read_table
from oddhours.llm.token_counts import UnigramVocabulary, count_tokens
from oddhours.llm.toxicity import Lexicon, score_toxicity
from oddhours.llm.urls import UrlRule, derive_weak_labels, classify_urls
from oddhours.llm.vocabularies import vocabulary_path
from oddhours.sources.scratch import materialize

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

MIX_CONFIG = MixConfig(
    partial(weights_in_turn, cycle=(3, 1, 2)), share=1.5, max_epochs=2
)

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labelled documents, holding out one fifth for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, 5))
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip repeated substrings of 400+ bytes, and runs of 51+ words shared with another document, from `text`.

    `n_removed`, `n_spans` and `kept_sha256` reflect only the byte rule and are byte-exact. `n_shared` counts the
    bytes matched by the word rule, including any overlap with the byte rule. Characters split by a span boundary
    are also removed from `text`. A fully duplicated document keeps its row, with empty text.
    """
    retained_bytes = concat_ws(
        "", retained_fragments(col("text"), col("repeats"))
    ).cast("binary")
    return find_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400, shared_words=51
    ).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        expr(
            "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        expr("bigint(size(repeats)) AS n_spans"),
        sha2(retained_bytes, 256).alias("kept_sha256"),
        strip_repeated_spans(
            col("text"), union_spans(col("repeats"), col("shared"))
        ).alias("text"),
        expr("size(repeats) + size(shared) > 0 AS was_cut"),
        expr(
            "aggregate(shared, 0L, (total, span) -> total + span.end - span.start) AS n_shared"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by two-word shingles and flag the one to keep in each cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        vocabulary_path(COUNTING_VOCABULARY)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "n_tokens"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(1, 3)
    )
    return identify_languages(
        docs, train_language_models(docs.filter("NOT held_out"))
    ).select("doc_id", "held_out", "lang_pred", "score", "bits_per_symbol", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using the learned lexicon."""
    return score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_lexicon(spark, data_dir)
    ).select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "n_matches",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix across all epochs."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(col("text")).alias("size")
    )
    return allocate_budget(materialize(doc_sizes), MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(docs, vocabulary_path(PACKING_TOKENIZER))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        estimate_num_shards(docs),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to how many of its host's pages are junk."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages.select("page_id", "url"), derive_weak_labels(pages), URL_RULES
    ).drop("url")
