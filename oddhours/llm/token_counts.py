"""Unigram token counting, using a trie to share Viterbi state between pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Each trie node therefore caches its
prefix's best score and token count for reuse by every pre-token with that prefix.
"""

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from oddhours.llm.arrays import chunk_by_bytes, segment_sums

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0
_CHUNK_BYTES = 1 << 23


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their log probabilities. Out-of-vocabulary characters fall back to one token per UTF-8 byte."""

    scores: dict[str, float]

    @classmethod
    def from_sentencepiece(cls, path: Path | str) -> "UnigramVocabulary":
        """Load a SentencePiece model. BPE scores are ranks, so they are converted to log probabilities by Zipf's law."""
        model = SentencePieceProcessor(model_file=str(path))
        ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            total = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * total) for rank in range(1, len(ids) + 1)]
        return cls(dict(zip(model.id_to_piece(ids), scores)))


class PrefixTrie:
    """Per-task cache of scored pre-tokens. It is cleared on exceeding `max_nodes`, which does not affect counts."""

    def __init__(
        self, vocabulary: UnigramVocabulary, max_nodes: int = 1_000_000
    ) -> None:
        self._max_nodes = max_nodes
        self._unknown = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        # Index every suffix of every piece so that the backward search from a node can stop early.
        self._endings = {
            piece[start:]: -math.inf
            for piece in vocabulary.scores
            for start in range(1, len(piece))
        }
        self._endings |= vocabulary.scores
        self._clear()

    def __len__(self) -> int:
        return len(self._scores)

    def _clear(self) -> None:
        self._children, self._scores, self._tokens = (
            {},
            array("d", [0.0]),
            array("q", [0]),
        )

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token, scoring any uncached prefixes, and return its token count."""
        if len(self._scores) > self._max_nodes:
            self._clear()
        children = self._children
        scores = self._scores
        counts = self._tokens
        suffix_scores = self._endings
        node, path = 0, [0]
        for character in pre_token:
            child = children.get(node << 21 | ord(character))
            if child is None:
                break
            path.append(node := child)
        for end in range(len(path), len(pre_token) + 1):
            character = pre_token[end - 1]
            score = suffix_scores.get(character, -math.inf)
            count = 1
            if score == -math.inf:
                score = self._unknown
                count = len(character.encode())
            best_score = scores[node] + score
            count = counts[node] + count
            for start in range(end - 2, -1, -1):
                score = suffix_scores.get(pre_token[start:end])
                if score is None:
                    break
                score += scores[path[start]]
                if score >= best_score:
                    best_score, count = score, counts[path[start]] + 1
            children[node << 21 | ord(character)] = node = len(scores)
            path.append(node)
            scores.append(best_score)
            counts.append(count)
        return counts[node]


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add `n_tokens`, the length of each full text's most likely segmentation, without a shuffle.

    A pre-token begins at the start of the text and at every space. Ties go to the segmentation with the
    longer final piece. Null and empty texts have zero tokens; duplicate rows get the same count.
    """

    @arrow_udf("long")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PrefixTrie(vocabulary)

        def count_chunk(texts: pa.Array) -> np.ndarray:
            split = pc.split_pattern(pc.replace_substring(texts, SPACE, " "), " ")
            pre_tokens = split.flatten().dictionary_encode()
            counts = np.array(
                [
                    trie.insert(SPACE + text)
                    for text in pre_tokens.dictionary.to_numpy(False)
                ],
                np.int64,
            )
            totals = segment_sums(
                counts[pre_tokens.indices.to_numpy()], split.offsets.to_numpy()
            )
            return np.where(pc.binary_length(texts).to_numpy() > 0, totals, 0)

        for batch in batches:
            yield pa.array(
                np.concatenate(
                    [
                        count_chunk(texts)
                        for texts in chunk_by_bytes(batch, _CHUNK_BYTES)
                    ]
                )
            )

    return docs.withColumn("n_tokens", token_counts("text"))
