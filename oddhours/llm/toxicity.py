"""Toxicity scoring by weighted lexicon term density, using a single Aho-Corasick pass over normalised text."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from oddhours.llm.arrays import chunk_by_bytes
from oddhours.llm.columns import expand_struct
from oddhours.llm.folding import normalise_texts, normalise_phrase

_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus `exceptions`: allowlisted phrases inside which terms are ignored.

    Each term or exception is a word or phrase. A trailing `*` is a wildcard for one or more further letters.
    A text's density is its total matched weight divided by (word count + `padding_words`). This smoothing keeps
    a single match from flagging a very short text. A density equal to `threshold` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()
    threshold: float = 0.005
    padding_words: int = 50


class LexiconMatcher:
    """Aho-Corasick matcher for a lexicon's terms and exceptions."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        for term, weight in [
            *sorted(lexicon.weights.items()),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if normalised_term := normalise_phrase(term):
                pattern = (
                    f" {normalised_term}"
                    if term.endswith("*")
                    else f" {normalised_term} "
                )
                self._automaton.add_word(
                    pattern, (len(pattern), term.endswith("*"), weight)
                )
        self._automaton.make_automaton()

    def matches(self, normalised_text: str) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, weight) for each matched term, skipping those inside an exception or a longer term."""
        candidates = []
        for last_index, (length, is_prefix, weight) in (
            self._automaton.iter(normalised_text) if len(self._automaton) else ()
        ):
            end = normalised_text.index(" ", last_index)
            if not is_prefix or end > last_index + 1:
                candidates.append((last_index - length + 2, end, weight))
        candidates.sort(
            key=lambda match: (
                match[0],
                -match[1],
                match[2] is not None,
                -(match[2] or 0),
            )
        )
        max_end = 0
        for start, end, weight in candidates:
            if end > max_end and weight is not None:
                yield start, end, weight
            max_end = max(max_end, end)


def toxicity_struct(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct column with the text's `score` (0 to 1), `density` and `n_matches`."""

    @arrow_udf("score double, density double, n_matches long")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)

        def score_chunk(texts: pa.Array) -> pa.Array:
            normalised_text, text_starts, word_counts = normalise_texts(
                texts.to_pylist()
            )
            match_starts, _, weights = np.reshape(
                list(matcher.matches(normalised_text)), (-1, 3)
            ).T
            text_indices = np.searchsorted(text_starts, match_starts) - 1
            density = np.bincount(text_indices, weights, len(texts)) / np.maximum(
                word_counts + lexicon.padding_words, 1
            )
            fields = {
                "score": density / (density + lexicon.threshold),
                "density": density,
                "n_matches": np.bincount(text_indices, minlength=len(texts)),
            }
            return pa.record_batch(fields).to_struct_array()

        for batch in batches:
            yield pa.concat_arrays(
                [score_chunk(texts) for texts in chunk_by_bytes(batch, _CHUNK_BYTES)]
            )

    return score_texts(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each document's full text and add the `toxicity_struct` fields as columns, without a shuffle.

    Null and empty texts score 0, as does every text if the lexicon is empty. Duplicate rows get the same score.
    """
    return expand_struct(docs, toxicity_struct(col("text"), lexicon))


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep only documents with a toxicity score below 0.5."""
    return docs.filter(toxicity_struct(col("text"), lexicon).score < 0.5)
