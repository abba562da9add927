"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last return only the columns of the `documents` table. See each stage's operator for how it handles null,
empty and duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from oddhours.llm.mixing import mix_documents
from oddhours.llm.near_duplicates import drop_near_duplicates
from oddhours.llm.packing import pack_documents
from oddhours.llm.queries import MIX_CONFIG, PACKING_TOKENIZER, toxicity_lexicon
from oddhours.llm.repeats import remove_repeats
from oddhours.llm.toxicity import drop_toxic
from oddhours.llm.vocabularies import vocabulary_path
from oddhours.sources.scratch import materialize, workspace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Minimum length of a duplicate passage. Fifty words reach this size even if they are short.
PASSAGE_BYTES = 200


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` for rows flagged `was_cut` and select the document columns."""
    n_chars = when(col("was_cut"), length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a lexicon learned from the labels in `sf_dir`."""
    return drop_toxic(docs.select(DOCUMENT_COLUMNS), toxicity_lexicon(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of near-duplicates (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages duplicated across documents, and drop documents that become empty as a result."""
    return _refresh_n_chars(
        remove_repeats(
            docs.select(DOCUMENT_COLUMNS), PASSAGE_BYTES, within_documents=False
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document sampled twice yields two rows with the same id."""
    return _refresh_n_chars(mix_documents(docs.select(DOCUMENT_COLUMNS), MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with their ids, into sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with workspace(spark) as save:
        for _, stage in preprocessing_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
