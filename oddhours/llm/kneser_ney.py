"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999).

Spark counts the n-grams of all training texts. A model consists of two lookup tables, each a pair of hash and
value arrays sorted by hash: one for discounted n-gram probabilities and one for context backoff weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, shiftright

from oddhours.llm.arrays import (
    code_points,
    lengths_to_offsets,
    chunk_by_bytes,
    splitmix64,
    map_code_points,
)
from oddhours.sources.scratch import Save

# An n-gram is packed into a long, last symbol in the lowest bits. No symbol is 0, so different orders never collide.
NGRAM_ORDER = 4
_SYMBOL_BITS = 15
_BOUNDARY = 1
_ALPHABET_SIZE = 2**_SYMBOL_BITS - 1

DISCOUNT = 0.75

_CHUNK_BYTES = 1 << 21


def _encode_character(character: str) -> int:
    return (
        ord(character.lower()[0]) % (_ALPHABET_SIZE - 1) + 2
        if character.isalpha()
        else _BOUNDARY
    )


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and at each word end, with the offsets that delimit each text.

    Case is ignored, and consecutive non-letters collapse into one boundary. A text without letters has no n-grams.
    """
    padding = " " * (NGRAM_ORDER - 1)
    padded = [f"{padding}{text} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    symbols = map_code_points(
        code_points("".join(padded)), _encode_character, np.uint16
    )
    is_scored = symbols != _BOUNDARY
    is_scored[1:] |= symbols[:-1] != _BOUNDARY
    keep_mask = is_scored.copy()
    keep_mask[offsets[:-1, None] + np.arange(NGRAM_ORDER - 1)] = True
    filtered_symbols = symbols[keep_mask]
    ngrams = filtered_symbols[: len(filtered_symbols) - NGRAM_ORDER + 1].astype(
        np.int64
    )
    for position in range(1, NGRAM_ORDER):
        ngrams <<= _SYMBOL_BITS
        ngrams |= filtered_symbols[position : position + len(ngrams)]
    return ngrams[is_scored[keep_mask][NGRAM_ORDER - 1 :]], lengths_to_offsets(
        np.add.reduceat(is_scored, offsets[:-1], dtype=np.int64)
    )


@dataclass(frozen=True)
class HashArray:
    """An immutable map from n-grams to numbers, using binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build the map from distinct n-grams and their values."""
        hashes = splitmix64(ngrams.view(np.uint64))
        order = hashes.argsort()
        return cls(hashes[order], values[order])

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Return the value of each n-gram, or `default` if it is missing."""
        hashes = splitmix64(ngrams.view(np.uint64))
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model, where P(symbol | context) = `discounted` + `backoff` * lower-order probability."""

    discounted: HashArray
    backoff: HashArray

    @classmethod
    def of(cls, ngrams: np.ndarray, probs: np.ndarray) -> "CharacterModel":
        """Build a model from n-grams and their discounted probabilities.

        Each context's backoff weight is its remaining probability mass, so a pruned model still sums to 1.
        """
        contexts, context_indices = np.unique(
            ngrams >> _SYMBOL_BITS, return_inverse=True
        )
        return cls(
            HashArray.of(ngrams, probs),
            HashArray.of(contexts, 1 - np.bincount(context_indices, probs)),
        )

    def surprisal(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last symbol of each n-gram."""
        probability = 1 / _ALPHABET_SIZE
        for order in range(1, NGRAM_ORDER + 1):
            suffix = ngrams & (2 ** (order * _SYMBOL_BITS) - 1)
            probability = (
                self.discounted.get(suffix, 0.0)
                + self.backoff.get(suffix >> _SYMBOL_BITS, 1.0) * probability
            )
        return -np.log2(probability)


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count n-gram occurrences per integer label, returning `label`, `gram` and `count` columns."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                chunks = chunk_by_bytes(
                    batch["text"].filter(labels == label), _CHUNK_BYTES
                )
                ngrams, counts = zip(
                    *(
                        np.unique(extract_char_ngrams(chunk)[0], return_counts=True)
                        for chunk in chunks
                    )
                )
                ngrams, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
                totals = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
                yield pa.record_batch(
                    {
                        "label": np.full(len(ngrams), label),
                        "gram": ngrams,
                        "count": totals,
                    }
                )

    partial_counts = labelled.select("label", "text").mapInArrow(
        count_batches, "label long, gram long, count long"
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def build_models(
    counts: DataFrame, max_ngrams: int, save: Save
) -> dict[int, CharacterModel]:
    """Build one model per `label`, keeping at most its `max_ngrams` most frequent n-grams.

    Lower orders use continuation counts: the number of distinct symbols preceding an n-gram. Pruning runs last,
    so the retained probabilities reflect all the text. A label whose n-grams are all pruned gets no model.
    """
    all_counts = order_counts = counts
    for order in range(NGRAM_ORDER - 1, 0, -1):
        suffix = col("gram").bitwiseAND(2 ** (order * _SYMBOL_BITS) - 1)
        order_counts = order_counts.groupBy("label", suffix.alias("gram")).count()
        all_counts = all_counts.unionByName(order_counts)
    context_window = Window.partitionBy("label", shiftright("gram", _SYMBOL_BITS))
    ngrams = save(
        all_counts.withColumn(
            "share", (col("count") - DISCOUNT) / F.sum("count").over(context_window)
        )
    )

    cumulative_ngrams = F.sum("grams").over(
        Window.partitionBy("label").orderBy(desc("count"))
    )
    cutoffs = (
        ngrams.groupBy("label", "count")
        .agg(count("*").alias("grams"))
        .withColumn("size", cumulative_ngrams)
        .filter(col("size") <= max_ngrams)
        .groupBy("label")
        .agg(F.min("count").alias("cutoff"))
    )
    retained = (
        ngrams.join(save(cutoffs), "label")
        .filter("count >= cutoff")
        .select("label", "gram", "share")
        .toArrow()
    )
    labels, codes, probs = (
        column.to_numpy() for column in retained.sort_by("gram").columns
    )
    return {
        int(label): CharacterModel.of(codes[labels == label], probs[labels == label])
        for label in np.unique(labels)
    }
