"""Batched byte-level BPE tokenization that encodes each distinct word only once."""

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from oddhours.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    chunk_by_bytes,
)

_WORDS_PER_CALL = 256
_CHUNK_BYTES = 1 << 20

# Bytes that cannot start whitespace. The four non-ASCII exclusions are the UTF-8 lead bytes of all Unicode spaces.
_BEGINS_WORD = np.arange(256) > 0x20
_BEGINS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def read_tokenizer(path: Path | str) -> str:
    """Read a tokenizer's JSON definition and validate that it uses default byte-level pre-tokenization."""
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" .,")
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return guaranteed token boundaries: a space before a word, a period or comma after one, and text boundaries."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & _BEGINS_WORD[data[1:]]
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_start[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = True
    is_start[offsets] = True
    return np.flatnonzero(is_start)


class WordEncoder:
    """Caching encoder that produces the same ids as tokenizing whole texts, without adding special tokens.

    An LRU cache keeps about `memory_bytes` of words and their token ids between calls.
    """

    def __init__(self, definition: str, memory_bytes: int = 32 << 20) -> None:
        self._memory_bytes = memory_bytes
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in batches, using token byte lengths to split the ids back into one list per word."""
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(
                [batch.to_numpy(False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encodings), np.uint32
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), to_byte_buffer(words)[1]
            ),
            ids,
        )

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, tokenizing only cache misses."""
        positions = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        unused = np.flatnonzero(positions < 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[hits]] = hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = inserted = len(positions) + np.arange(
            len(new_words)
        )
        all_words = pa.concat_arrays([self._known_words, new_words])
        all_ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])

        by_recency = np.concatenate([hits, inserted, unused])
        entry_bytes = pc.binary_length(all_words).to_numpy() + 4 * (
            all_ids.value_lengths().to_numpy() + 2
        )
        retained = by_recency[np.cumsum(entry_bytes[by_recency]) <= self._memory_bytes]
        self._known_words, self._known_ids = all_words.take(retained), all_ids.take(
            retained
        )
        return all_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each chunk of texts, yield the flattened token ids and the offsets delimiting each text."""
        words, chunk_word_offsets = [], []
        for chunk in chunk_by_bytes(texts, _CHUNK_BYTES):
            data, offsets = to_byte_buffer(chunk)
            starts = _word_starts(data, offsets)
            # Append an empty word to every chunk because Arrow would skip a chunk with no words.
            words.append(to_binary_array(data, np.append(starts, len(data))))
            chunk_word_offsets.append(np.searchsorted(starts, offsets))
        words = pa.chunked_array(words).dictionary_encode().chunks
        encoded = self._recall_or_encode(words[0].dictionary.cast(pa.string()))
        for chunk, word_offsets in zip(words, chunk_word_offsets, strict=True):
            ids = encoded.take(chunk.indices)
            yield ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
                np.int64
            )
