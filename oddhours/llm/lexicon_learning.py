"""Learn a toxicity lexicon from labelled documents: first its terms, then its exceptions, then its threshold."""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    log,
    pmod,
    xxhash64,
)

from oddhours.llm.arrays import chunk_by_bytes, splitmix64, hash_strings
from oddhours.llm.folding import normalise_texts
from oddhours.llm.toxicity import Lexicon, LexiconMatcher, toxicity_struct
from oddhours.sources.scratch import Save, workspace

_CHUNK_BYTES = 1 << 19
_COUNT_CHUNK_BYTES = 1 << 23
_SHORTEST_STEM, _LONGEST_STEM = 3, 10
_MAX_WORD_LENGTH = 40
# A term must be at least this many times as frequent in toxic text as in clean text.
_MIN_FREQUENCY_RATIO = 15.0
# A phrase is an exception if it occurs in at least this many clean texts and in no toxic text.
_MIN_EXCEPTION_TEXTS = 3


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the `uses` of each word by class, where a use is a distinct trigram centred on the word.

    Toxic uses keep their `context` hash so that Spark can deduplicate them globally; otherwise a heavily duplicated
    toxic text would make all its words look toxic. Clean uses are only deduplicated per chunk, which is conservative.
    """
    for batch in batches:
        for is_toxic in (False, True):
            for texts in chunk_by_bytes(
                batch["text"].filter(pc.equal(batch["toxic"], is_toxic)),
                _COUNT_CHUNK_BYTES,
            ):
                normalised = [
                    normalise_texts(chunk.to_pylist())[0]
                    for chunk in chunk_by_bytes(texts, _CHUNK_BYTES)
                ]
                words = (
                    pc.split_pattern(pa.array(normalised), " ")
                    .flatten()
                    .dictionary_encode()
                )
                word_ids = words.indices.to_numpy()
                hashes = hash_strings(words.dictionary)[word_ids]
                contexts = (
                    splitmix64(splitmix64(hashes[:-2]) ^ hashes[1:-1]) ^ hashes[2:]
                )
                contexts, first_indices = np.unique(
                    contexts.view(np.int64), return_index=True
                )
                centre_ids = word_ids[first_indices + 1]
                counts = np.ones(len(first_indices), np.int64)
                if not is_toxic:
                    centre_ids, counts = np.unique(centre_ids, return_counts=True)
                context = (
                    pa.array(contexts)
                    if is_toxic
                    else pa.nulls(len(centre_ids), pa.int64())
                )
                yield pa.record_batch(
                    {
                        "word": words.dictionary.take(centre_ids),
                        "context": context,
                        "uses": counts,
                    }
                )


def _find_candidate_terms(examples: DataFrame, max_terms: int, save: Save) -> list[Row]:
    """Return words and stems that are significantly more frequent in toxic text, correcting for multiple testing.

    Each row has the term's counts in `toxic` and `clean` text, its frequency `ratio`, and its `evidence`:
    the log-likelihood ratio against equal frequencies.
    """
    occurrences = examples.mapInArrow(
        _count_words, "word string, context long, uses long"
    ).filter("word > ' '")
    word_counts = save(
        occurrences.groupBy("word", "context")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("word")
        .agg(
            count("context").alias("toxic"),
            expr("sum(IF(context IS NULL, uses, 0)) AS clean"),
        )
    )
    n_toxic, n_clean, vocab_size = word_counts.selectExpr(
        "sum(toxic)", "sum(clean)", "count(*)"
    ).first()
    if not (n_toxic and n_clean):
        return []
    stems = (
        f"IF(length(word) > {n}, left(word, {n}) || '*', NULL)"
        for n in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    )
    full_word = f"IF(length(word) <= {_MAX_WORD_LENGTH}, word, NULL)"
    log_likelihood_ratio = " + ".join(
        f"{label} * ln(greatest({label}, 1) / (toxic + clean) / {total / (n_toxic + n_clean)}D)"
        for label, total in (("toxic", n_toxic), ("clean", n_clean))
    )
    return (
        word_counts.selectExpr(
            f"explode(array({full_word}, {', '.join(stems)})) AS term", "toxic", "clean"
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .selectExpr(
            "*",
            f"{log_likelihood_ratio} AS evidence",
            f"toxic / (clean + 0.5D) * {n_clean / n_toxic}D AS ratio",
        )
        .filter(
            (col("ratio") >= _MIN_FREQUENCY_RATIO)
            & (col("evidence") >= math.log(vocab_size) + 2)
        )
        .orderBy(desc("evidence"), desc(F.length("term")), desc("term"))
        .take(max_terms)
    )


def _weight_non_overlapping_terms(candidates: list[Row]) -> dict[str, float]:
    """Assign weights to terms in order of `evidence`, skipping any that overlaps a term already selected.

    A weight is the fraction of a term's occurrences that would be toxic if both classes had the same amount of text.
    """
    weights, blocked_stems = {}, set()
    for candidate in candidates:
        stems = {
            candidate.term[:length] + "*" for length in range(1, len(candidate.term))
        }
        if candidate.term not in blocked_stems and weights.keys().isdisjoint(stems):
            weights[candidate.term] = candidate.ratio / (candidate.ratio + 1)
            blocked_stems |= stems
    return weights


def _extract_matched_phrases(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield each matched word and its left and right bigrams, deduplicated per text."""
    matcher = LexiconMatcher(lexicon)
    for batch in batches:
        row_offset = 0
        for texts in chunk_by_bytes(batch["text"], _CHUNK_BYTES):
            normalised, text_starts, _ = normalise_texts(texts.to_pylist())
            row_phrases = set()
            for start, end, _ in matcher.matches(normalised):
                row_index = row_offset + int(text_starts.searchsorted(start)) - 1
                prev_start = normalised.rfind(" ", 0, start - 1) + 1
                next_end = max(normalised.find(" ", end + 1), end)
                phrases = (
                    normalised[start:end],
                    normalised[prev_start:end],
                    normalised[start:next_end],
                )
                row_phrases.update(
                    (row_index, phrase) for phrase in phrases if "\n" not in phrase
                )
            row_offset += len(texts)
            if row_phrases:
                row_indices, phrases = map(list, zip(*row_phrases))
                yield pa.record_batch(
                    {"phrase": phrases, "toxic": batch["toxic"].take(row_indices)}
                )


def _learn_exceptions(
    examples: DataFrame, lexicon: Lexicon, max_terms: int
) -> frozenset[str]:
    phrases = (
        examples.mapInArrow(
            partial(_extract_matched_phrases, lexicon=lexicon),
            "phrase string, toxic boolean",
        )
        .filter(F.length("phrase") <= 2 * _MAX_WORD_LENGTH)
        .groupBy("phrase")
        .agg(count("*").alias("texts"), bool_or("toxic").alias("toxic"))
        .filter(f"NOT toxic AND texts >= {_MIN_EXCEPTION_TEXTS}")
    )
    return frozenset(
        row.phrase for row in phrases.orderBy(desc("texts"), "phrase").take(max_terms)
    )


def _tune_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the threshold that minimises a smoothed classification error, which partly penalises small margins."""
    density_bin = F.round(log(toxicity_struct(col("text"), lexicon).density), 1)
    histogram = (
        examples.select(density_bin.alias("step"), "toxic")
        .groupBy("step", "toxic")
        .count()
        .collect()
    )
    matched = sorted(row for row in histogram if row.step is not None)
    if not matched:
        return lexicon.threshold
    log_densities, is_toxic, counts = np.array(matched, float).T
    # If no clean example contains a term, the threshold ends up slightly below the lowest toxic density.
    log_thresholds = np.arange(
        log_densities.min() - 0.5, log_densities.max() + 0.5, 0.05
    )
    margins = (log_densities - log_thresholds[:, None]) * np.where(is_toxic, 1, -1)
    return math.exp(log_thresholds[((1 - np.tanh(4 * margins)) @ counts).argmin()])


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Learn a lexicon from the documents that `labels` marks by `doc_id` as `toxic` (1) or clean (0).

    At most `max_examples` ids are sampled by hash, so that they can be broadcast and no text is
    shuffled. Terms and exceptions are each limited to `max_terms`. Null labels are ignored, and
    an id with both labels is treated as toxic. The lexicon is empty unless both classes have examples.
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sample = (
        labels.filter(
            pmod(xxhash64("doc_id"), lit(max(labels.count(), 1))) < max_examples
        )
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    with workspace(docs.sparkSession) as save:
        examples = save(
            docs.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .select("text", "toxic")
        )
        lexicon = Lexicon(
            _weight_non_overlapping_terms(
                _find_candidate_terms(examples, max_terms, save)
            )
        )
        lexicon = replace(
            lexicon, exceptions=_learn_exceptions(examples, lexicon, max_terms)
        )
        return replace(lexicon, threshold=_tune_threshold(examples, lexicon))
