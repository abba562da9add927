import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from oddhours.llm.bin_search import best_fit_decreasing, exchange_items
from oddhours.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    tokenize_into_pieces,
)
from oddhours.llm.queries import PACKING_TOKENIZER, packed_pieces
from oddhours.llm.tables import read_table
from oddhours.llm.tokenizing import WordEncoder, read_tokenizer
from oddhours.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r.,'a1é\xa0\x85\u2003\u3000\u1680€😀\x1c",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return WordEncoder(read_tokenizer(path))


def sequence_fills(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    [(token_ids, offsets)] = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_exchanges_preserve_items_and_never_add_bins(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = exchange_items(initial_bins, 30)
    assert sorted(item for items in bins for item in items) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in bins) and len(bins) <= len(
        initial_bins
    )


def test_exchanges_remove_most_excess_bins_from_best_fit():
    assert (
        len(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)),
        len(exchange_items([[4, 4], [3, 3, 3], [3]], 10)),
    ) == (3, 2)
    rng = random.Random(0)
    lengths = [rng.randint(400, 900) for _ in range(2000)]
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    assert (
        len(exchange_items(initial_bins, 2048)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


def test_sample_is_split_as_specified_and_packed_near_optimally(
    spark, sample_dir, plain_ids
):
    pieces = collect_sorted_by_id(packed_pieces(spark, sample_dir))
    expected = []
    for doc in collect_sorted_by_id(read_table(spark, sample_dir, "documents")):
        token_ids = np.array([*plain_ids(doc["text"]), 0], "<u4")
        boundaries = [0, *reversed(range(len(token_ids), 0, -2048))]
        expected += [
            (doc["doc_id"], n, start, end - start, zlib.crc32(token_ids[start:end]))
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == expected
    sequence_lengths = sequence_fills(pieces, 2048)
    assert len(sequence_lengths) < sequence_lengths.total() / 2048 + 2


def test_edge_case_documents_round_trip_through_packing(spark, path, plain_ids):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, random_text(1, 20_000), "x" * 5000, " a" * 63, " a" * 64]
        ),
        (None, "no id"),
        (3, "x"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "length", "ids"
    )
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_into_pieces(docs_df, path, capacity=64), "shard", "offset"
        ),
        shards=5,
        capacity=64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = collect_sorted_by_id(packed_df, "piece")
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        actual[piece["doc_id"]] += sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*plain_ids(text), 0]
    assert actual == expected and sequence_fills(pieces, 64) == {
        sequence_id: len(token_ids) for sequence_id, token_ids in sequences.items()
    }


def test_empty_input_produces_no_sequences(spark, path):
    assert pack_documents(make_documents(spark, []), path).count() == 0


def test_rejects_tokenizer_incompatible_with_per_word_encoding():
    with pytest.raises(ValueError):
        read_tokenizer(vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "memory_bytes, encoded_again",
    [(10_000, [" five"]), (0, ["one", " three", " five", ""])],
)
def test_caches_words_between_calls_within_memory_limit(
    path, plain_ids, monkeypatch, memory_bytes, encoded_again
):
    encoder = WordEncoder(read_tokenizer(path), memory_bytes)
    encode_calls = []
    original_encode_words = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda words: encode_calls.append(words.to_pylist())
        or original_encode_words(words),
    )
    for text in (
        "one two three",
        "one three five",
        "one three five",
        "",
        "one five two",
    ):
        [(token_ids, _)] = encoder.encode(pa.array([text]))
        assert token_ids.tolist() == plain_ids(text)
    assert encode_calls[1] == encoded_again
