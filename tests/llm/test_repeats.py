import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddhours.llm.queries import repeated_passages
from oddhours.llm.repeats import find_repeats, remove_repeats
from oddhours.llm.suffix_sort import suffix_array
from oddhours.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def brute_force(texts, window, within_documents=True):
    """Yield the duplicated byte ranges of each text by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter()
    for data in encoded_texts:
        window_hashes = [
            hash(data[i : i + window]) for i in range(len(data) - window + 1)
        ]
        counts.update(window_hashes if within_documents else set(window_hashes))
    for data in encoded_texts:
        spans = []
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                start = spans.pop()["start"] if spans and spans[-1]["end"] >= i else i
                spans.append({"start": start, "end": i + window})
        yield spans


def shared_by_brute_force(texts, ngram_size):
    """Yield each text's byte ranges covered by word n-grams shared with other texts, by counting every n-gram."""
    words_by_doc = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    ngrams_by_doc = [
        [
            tuple(word[0] for word in words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        spans = []
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + ngram_size))
        yield [
            {"start": words[start].start(), "end": words[end - 1].end()}
            for start, end in spans
        ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 4))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    symbols = symbols * repeats
    assert suffix_array(symbols) == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(
    "window, within, bucket_pieces", [(14, True, 1000), (100, True, 2), (70, False, 2)]
)
def test_finds_overlapping_repeats_regardless_of_bucket_size(
    spark, window, within, bucket_pieces
):
    rng = random.Random(window)
    source = "".join(rng.choices("ab", k=600))
    spans_by_doc = [
        [
            (start, start + rng.randint(window - 3, window + 20))
            for start in rng.sample(range(500), 3)
        ]
        for _ in range(25)
    ]
    texts = [
        rng.choice("aé\0").join(source[start:end] for start, end in spans)
        for spans in spans_by_doc
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "z" * window,
        "y" * (window + 1),
        "\0" * 300,
        "abc" * 200,
    ]
    texts.append("".join(f"{random_text(1, 30)}{n}" for n in range(9)))
    result = find_repeats(make_documents(spark, texts), window, within, bucket_pieces)
    assert [row["repeats"] for row in collect_sorted_by_id(result)] == list(
        brute_force(texts, window, within)
    )


def test_sample_matches_brute_force(spark, sample_dir):
    texts = [
        row["text"]
        for row in collect_sorted_by_id(read_table(spark, sample_dir, "documents"))
    ]
    for row, text, spans in zip(
        collect_sorted_by_id(repeated_passages(spark, sample_dir)),
        texts,
        brute_force(texts, 400),
        strict=True,
    ):
        remaining_bytes = bytearray(text.encode())
        for span in reversed(spans):
            del remaining_bytes[span["start"] : span["end"]]
        assert (row["n_bytes"], row["n_bytes"] - row["n_removed"]) == (
            len(text.encode()),
            len(remaining_bytes),
        )
        assert (row["n_spans"], row["kept_sha256"]) == (
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )


def test_query_returns_deduplicated_text_for_every_document(spark, tmp_path):
    passage = random_text(1, 90, "abcdef")[:400]
    short_passage = random_text(2, 90, "abcdef")[:399]
    intra_doc_repeat = random_text(3, 90)
    unique_text = random_text(4, 500)
    first_word, *_, last_word = short_passage.split(" ")
    cases = [
        (f"before {passage} after", "before  after"),
        # The characters next to the passage share a UTF-8 byte across documents, so the span boundaries split them.
        (f"one é{passage}ä end", "one  end"),
        (f"two ©{passage}ö", "two "),
        (passage, ""),
        (f"<{intra_doc_repeat}|{intra_doc_repeat}>", "<|>"),
        # Under 400 bytes, but over 50 words. The brackets make the first and last words differ.
        *(
            (f"{a}{short_passage}{b}", f"{a}{first_word}  {last_word}{b}")
            for a, b in ("<>", "[]")
        ),
        *((text, text) for text in (unique_text, "", None)),
    ]
    texts = [text for text, _ in cases]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = repeated_passages(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
        "was_cut",
        "n_shared",
    ]
    rows = collect_sorted_by_id(result)
    assert [(row["text"], row["was_cut"]) for row in rows] == [
        (expected, expected != text) for text, expected in cases
    ]
    assert [row["n_removed"] for row in rows] == [
        400,
        402,
        402,
        400,
        2 * len(intra_doc_repeat.encode()),
        0,
        0,
        0,
        0,
        0,
    ]
    assert rows[1]["kept_sha256"] == hashlib.sha256(b"one \xc3\xa4 end").hexdigest()


def test_query_removes_shared_spans_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    passage = random_text(1, 51)
    fifty_words = random_text(2, 50)
    intra_doc_repeat = random_text(3, 51)
    long_passage = random_text(4, 90)
    letters = " ".join(random.Random(5).choices("abcdef", k=51))
    assert (
        max(len(text.encode()) for text in (passage, fifty_words, intra_doc_repeat))
        < 390
    )
    cases = [
        (f"one {passage} two", "one  two", passage),
        ("trois\t" + passage.replace(" ", "\n") + " été", "trois\t été", passage),
        (letters, "", letters),
        (f"x {letters} y", "x  y", letters),
        # The repeated byte span lies inside the shared word span in these two cases, and contains it in the next two.
        (f"so\t{long_passage}\tit ends 1", " 1", f"so {long_passage} it ends"),
        (f"so\n{long_passage}\nit ends 2", " 2", f"so {long_passage} it ends"),
        (f"3x {long_passage} x3", "33", long_passage),
        (f"4x {long_passage} x4", "44", long_passage),
        *(
            (text, text, "")
            for text in (
                f"a {fifty_words} b",
                f"c {fifty_words} d",
                f"{intra_doc_repeat} and {intra_doc_repeat}",
            )
        ),
    ]
    texts = [text for text, _, _ in cases]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(repeated_passages(spark, str(tmp_path)))
    assert [(row["text"], row["was_cut"]) for row in rows] == [
        (expected, expected != text) for text, expected, _ in cases
    ]
    assert [row["n_shared"] for row in rows] == [
        len(shared.encode()) for _, _, shared in cases
    ]
    for row, text in zip(rows[:4], texts):
        assert (row["n_removed"], row["n_spans"]) == (0, 0)
        assert row["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("width, bucket_pieces", [(1, 1000), (12, 2), (51, 1000)])
def test_finds_shared_ngrams_regardless_of_whitespace(spark, width, bucket_pieces):
    rng = random.Random(width)
    source = rng.choices(["a", "ab", "é", "漢\xa0字"], k=3000)
    words_by_doc = [
        [
            word
            for start in rng.sample(range(2900), 3)
            for word in source[start : start + width + rng.randint(-1, 20)]
        ]
        for _ in range(40)
    ]
    texts = [
        "".join(rng.choice([" ", "\r\n", "\t\x0b\x0c"]) + word for word in words)
        for words in words_by_doc
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "z " * width,
        "z " * 300,
        "y " * (width - 1),
        "y " * 300,
    ]
    result = find_repeats(
        make_documents(spark, texts), bucket_pieces=bucket_pieces, shared_words=width
    )
    assert [row["shared"] for row in collect_sorted_by_id(result)] == list(
        shared_by_brute_force(texts, width)
    )


@pytest.mark.parametrize("texts", [[], [None, "", " \n"]])
def test_corpus_without_words_has_no_shared_spans(spark, texts):
    assert [
        row["shared"]
        for row in collect_sorted_by_id(
            find_repeats(make_documents(spark, texts), shared_words=1)
        )
    ] == [[]] * len(texts)


def test_remove_repeats_handles_edge_case_rows(spark):
    passage = random_text(1, 90, "abcdef")[:400]
    short_passage = random_text(2, 90, "abcdef")[:399]
    duplicate_text = random_text(3, 90)
    long_text = random_text(4, 100_000)
    rows = [
        # The characters next to the passage share a UTF-8 byte across documents, so the span boundaries split them.
        (1, f"one é{passage}ä end", "one  end"),
        (2, f"{long_text}©{passage}ö", long_text),
        (3, f"<{short_passage}>", f"<{short_passage}>"),
        (3, f"[{short_passage}]", f"[{short_passage}]"),
        (4, passage[:200], passage[:200]),
        (5, passage[200:], passage[200:]),
        (None, f"no id {passage}", "no id "),
        (None, None, None),
        (6, "", ""),
    ]
    docs = table(
        spark,
        "doc_id long, text string, wanted string",
        [*rows, (7, duplicate_text, None), (7, duplicate_text, None)],
    )
    result_rows = collect_sorted_by_id(
        remove_repeats(
            with_conflicting_columns(docs, "doc", "variant", "repeats", "start", "data")
        )
    )
    assert len(result_rows) == len(rows)
    assert all(
        row["text"] == row["wanted"] and row["doc"] == row["row"] == "mine"
        for row in result_rows
    )


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0
