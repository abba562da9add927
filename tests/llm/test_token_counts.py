from hypothesis import given, settings
from hypothesis import strategies as st

from oddhours.llm.queries import COUNTING_VOCABULARY, token_counts
from oddhours.llm.tables import read_table
from oddhours.llm.token_counts import SPACE, PrefixTrie, UnigramVocabulary, count_tokens
from oddhours.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)

# Synthetic scores that produce many ties between segmentations.
TOY_VOCABULARY = UnigramVocabulary(
    {
        SPACE: -1.0,
        "a": -2.0,
        "b": -2.0,
        "ab": -4.0,
        "ba": -3.0,
        "abab": -9.0,
        "bca": -5.0,
    }
)


def enumerate_segmentations(text):
    """Yield (score, piece lengths in reverse order, token count) for every segmentation under `TOY_VOCABULARY`."""
    if not text:
        yield 0, (), 0
    for length in range(1, len(text) + 1):
        piece = text[-length:]
        if piece in TOY_VOCABULARY.scores or length == 1:
            score, count = (
                (TOY_VOCABULARY.scores[piece], 1)
                if piece in TOY_VOCABULARY.scores
                else (-19, len(piece.encode()))
            )
            yield from (
                (s + score, (length, *ls), c + count)
                for s, ls, c in enumerate_segmentations(text[:-length])
            )


def make_reference_counter(vocabulary):
    """Return a token counter that runs Viterbi on each pre-token without caching, trying every start for every end."""
    unknown_score = min(vocabulary.scores.values()) - 10
    max_piece_length = max(map(len, vocabulary.scores))

    def count_word_tokens(word):
        best = [(0, 0, 0)]
        for end in range(1, len(word) + 1):
            candidates = (
                []
                if word[end - 1] in vocabulary.scores
                else [(unknown_score, 1, len(word[end - 1].encode()))]
            )
            pieces = (
                word[start:end] for start in range(max(end - max_piece_length, 0), end)
            )
            candidates += [
                (vocabulary.scores[piece], len(piece), 1)
                for piece in pieces
                if piece in vocabulary.scores
            ]
            best.append(
                max(
                    (best[-size][0] + score, size, best[-size][2] + count)
                    for score, size, count in candidates
                )
            )
        return best[-1][2]

    return lambda text: (
        sum(count_word_tokens(SPACE + word) for word in text.split(" ")) if text else 0
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abcé", min_size=1, max_size=9), max_size=20),
    st.sampled_from([5, 1000]),
)
def test_trie_finds_optimal_segmentation_regardless_of_max_nodes(words, max_nodes):
    trie = PrefixTrie(TOY_VOCABULARY, max_nodes)
    assert [trie.insert(word) for word in words] == [
        max(enumerate_segmentations(word))[2] for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(TOY_VOCABULARY)
    for word in ("abab", "abba", "ab", "abab"):
        trie.insert(word)
    assert len(trie) == len({"", "a", "ab", "aba", "abab", "abb", "abba"})


def test_count_tokens_handles_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "ab" * 50_000, random_text(1, 20_000, "abc"), " ab  ab "]
    docs = with_conflicting_columns(make_documents(spark, texts), "n_tokens")
    counts = [
        row["n_tokens"]
        for row in collect_sorted_by_id(count_tokens(docs.union(docs), TOY_VOCABULARY))
    ]
    assert (
        counts[::2]
        == counts[1::2]
        == list(map(make_reference_counter(TOY_VOCABULARY), texts))
    )
    assert count_tokens(docs.limit(0), TOY_VOCABULARY).count() == 0


def test_sample_matches_reference_counter(spark, sample_dir):
    reference_counter = make_reference_counter(
        UnigramVocabulary.from_sentencepiece(vocabulary_path(COUNTING_VOCABULARY))
    )
    docs = collect_sorted_by_id(read_table(spark, sample_dir, "documents"))
    result_rows = collect_sorted_by_id(token_counts(spark, sample_dir))
    assert [row["n_tokens"] for row in result_rows] == [
        reference_counter(doc["text"]) for doc in docs
    ]
