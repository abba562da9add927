"""Exact substring deduplication using one suffix array per bucket of text.

A *window* is any substring of `min_bytes` bytes. Its *anchor* is its minimizer, the fixed-length substring with
the smallest hash, so equal windows have equal anchors. Consecutive windows that share an anchor form a *piece*.
Spark shuffles pieces into buckets by anchor, and a suffix array over each bucket finds its duplicate windows.
Buckets are independent, so no global sort is needed.

Identical pieces are deduplicated and enter the suffix array once, with an occurrence count. Buckets that are
still oversized are split recursively with longer anchors, until the anchor is the whole window.

Word-level matching runs the same search over fixed-width word codes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    get,
    inline,
    is_valid_utf8,
    lit,
    min_by,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from oddhours.llm.arrays import (
    to_byte_buffer,
    find_group_boundaries,
    lengths_to_offsets,
    chunk_by_bytes,
    splitmix64,
    rebatch_by_group,
)
from oddhours.llm.columns import let, unwrap_rows, wrap_rows
from oddhours.llm.suffix_sort import suffix_array
from oddhours.llm.word_codes import CODE_BYTES, encode_words, to_text_spans, word_codes
from oddhours.sources.scratch import Save, materialize, workspace

# Texts are keyed by id and content hash. The hash distinguishes rows with duplicate or null ids.
_TEXT_KEYS = ["doc", "variant"]
# Pieces are keyed by the two halves of a 128-bit digest of their bytes.
_PIECE_KEYS = ["high", "low"]
# The occurrence count of a text or piece and, if within-document repeats are exempt, the sole document containing it.
_OCCURRENCE_COLUMNS = ["copies", "owner"]

_PIECES_SCHEMA = "doc long, variant long, copies long, owner long, start int, length int, lead int, anchor long, high long, low long"
_RANGES_SCHEMA = "high long, low long, first int, end int"

_BLOCK_BYTES = 64
_CHUNK_BYTES = 1 << 18
_NARROWING = 16


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of every substring of `length` bytes by repeatedly doubling the hashed length."""
    hashes = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)[data]
    width = 1
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] * np.uint32(0x9E3779B1)
        combined ^= combined >> np.uint32(15)
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _anchor_positions(data: np.ndarray, window: int, choices: int) -> np.ndarray:
    """Return each window's anchor position, chosen from its first `choices` positions. Ties go to the leftmost."""
    anchor_chunks = [np.zeros(0, np.uint32)]
    for start in range(0, len(data) - window + 1, _CHUNK_BYTES):
        hashes = _rolling_hashes(
            data[start : start + _CHUNK_BYTES + window - 1], window - choices + 1
        )
        minima = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
            start, start + len(hashes), dtype=np.uint64
        )
        width = 1
        while width < choices:
            step = min(width, choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchor_chunks.append(minima.astype(np.uint32))
    return np.concatenate(anchor_chunks)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], window: int, choices: int, by_words: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the positions and hashes of each text's pieces. `lead` is the anchor's byte offset within the piece."""
    for batch in batches:
        row_offset = 0
        for texts in chunk_by_bytes(batch["data"], 8 * _CHUNK_BYTES):
            data, offsets = to_byte_buffer(encode_words(texts) if by_words else texts)
            anchors = _anchor_positions(data, window, choices)
            starts = np.union1d(
                np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
                offsets[offsets < len(anchors)],
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            ends = np.minimum(
                np.append(starts[1:], len(anchors))[: len(starts)] + window - 1,
                offsets[rows + 1],
            )
            starts, ends, rows = (
                values[ends - starts >= window] for values in (starts, ends, rows)
            )

            view, anchor_bytes = memoryview(data), window - choices + 1
            anchor_hashes = b"".join(
                xxhash.xxh3_64_digest(view[pos : pos + anchor_bytes])
                for pos in anchors[starts].tolist()
            )
            digests = b"".join(
                xxhash.xxh3_128_digest(view[a:b])
                for a, b in zip(starts.tolist(), ends.tolist())
            )
            digest_halves = np.frombuffer(digests, np.int64)
            source_rows = batch.select([*_TEXT_KEYS, *_OCCURRENCE_COLUMNS]).take(
                rows + row_offset
            )
            row_offset += len(texts)
            yield pa.record_batch(
                {
                    **{name: source_rows[name] for name in source_rows.column_names},
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "lead": (anchors[starts] - starts).astype(np.int32),
                    "anchor": np.frombuffer(anchor_hashes, np.int64),
                    "high": digest_halves[::2],
                    "low": digest_halves[1::2],
                }
            )


def _group_equal_windows(
    text: np.ndarray, is_start: np.ndarray, window: int, block_size: int
) -> Iterator[tuple]:
    """For each offset within a block, yield window positions grouped by content, and each group's start index.

    Equal windows must start at equal offsets within a block. The suffix array is built over whole blocks.
    Windows that start `shift` bytes before a block boundary are then ordered with one stable sort per byte.
    """
    symbols = np.unique(text.view(f"S{block_size}"), return_inverse=True)[1]
    starts = np.array(suffix_array(symbols.tolist())) * block_size
    starts = starts[starts > 0]
    starts = starts[
        sliding_window_view(is_start, block_size)[starts - block_size + 1].any(axis=1)
    ]
    prefixes = sliding_window_view(text, window)[starts]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = np.concatenate(
        ([0], np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), window))
    )

    order = np.arange(len(starts))
    prefix_ranks = np.zeros(len(starts), np.int64)
    for shift in range(block_size):
        if shift:
            byte = text[starts[order] - shift]
            by_byte = np.argsort(byte, kind="stable")
            order = order[by_byte]
            prefix_ranks = prefix_ranks[by_byte]
            byte = byte[by_byte]
            prefix_ranks = lengths_to_offsets(
                (prefix_ranks[1:] != prefix_ranks[:-1]) | (byte[1:] != byte[:-1])
            )
        suffix_ranks = np.cumsum(lcp < window - shift)[order]
        positions = starts[order] - shift
        is_window = is_start[positions]
        group_ids = (prefix_ranks * (len(starts) + 1) + suffix_ranks)[is_window]
        yield positions[is_window], np.flatnonzero(np.diff(group_ids, prepend=-1))


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of each piece covered by repeated windows. Pieces are padded to block-align anchors."""
    block_size = min(_BLOCK_BYTES, window)
    for pieces in rebatch_by_group(batches, ["anchor"]):
        # Deduplicate pieces emitted by duplicate rows, which `copies` already accounts for.
        pieces = pieces.take(np.append(0, find_group_boundaries(pieces, _PIECE_KEYS)))
        data, offsets = to_byte_buffer(pieces["data"])
        lengths = np.diff(offsets)
        padding = -pieces["lead"].to_numpy() % block_size
        slot_offsets = (
            lengths_to_offsets(-(-(padding + lengths) // block_size)) + 1
        ) * block_size
        piece_starts = slot_offsets[:-1] + padding
        text = np.zeros(
            slot_offsets[-1] + (window // block_size + 1) * block_size, np.uint8
        )
        is_start, is_repeated = np.zeros((2, len(text)), bool)
        for dst, src, length in zip(
            piece_starts.tolist(), offsets.tolist(), lengths.tolist()
        ):
            text[dst : dst + length] = data[src : src + length]
            is_start[dst : dst + length - window + 1] = True

        owners = pieces["owner"].dictionary_encode().indices.fill_null(-1).to_numpy()
        owners, copies = (
            np.repeat(values, np.diff(slot_offsets) // block_size)
            for values in (owners, pieces["copies"].to_numpy())
        )
        for positions, group_starts in _group_equal_windows(
            text, is_start, window, block_size
        ):
            blocks, sizes = positions // block_size - 1, np.diff(
                group_starts, append=len(positions)
            )
            min_owner, max_owner = (
                ufunc.reduceat(owners[blocks], group_starts)
                for ufunc in (np.minimum, np.maximum)
            )
            is_exempt = (min_owner >= 0) & (min_owner == max_owner)
            is_repeated[positions] = np.repeat(
                ((sizes > 1) | (copies[blocks[group_starts]] > 1)) & ~is_exempt, sizes
            )

        edges = np.flatnonzero(np.diff(is_repeated)) + 1
        rows = np.searchsorted(piece_starts, edges[::2], "right") - 1
        starts, ends = (
            pa.array(edge - piece_starts[rows], pa.int32())
            for edge in (edges[::2], edges[1::2] + window - 1)
        )
        yield pieces.select(_PIECE_KEYS).take(rows).append_column(
            "first", starts
        ).append_column("end", ends)


def _attach_piece_bytes(
    pieces: DataFrame, texts: DataFrame, by_words: bool
) -> DataFrame:
    """Add each piece's bytes as `data`. Pieces are grouped by text first to avoid copying the text per piece."""
    pieces_by_text = pieces.groupBy(*_TEXT_KEYS).agg(
        collect_list(struct(*pieces.columns)).alias("pieces")
    )
    pieces_with_data = transform(
        "pieces",
        lambda piece: piece.withField(
            "data", substring("data", piece.start + 1, piece["length"])
        ),
    )
    joined = texts.join(pieces_by_text.hint("shuffle_hash"), _TEXT_KEYS)
    if by_words:
        joined = joined.withColumn("data", word_codes(col("data")))
    return joined.select(inline(pieces_with_data))


def _find_covered_ranges(
    texts: DataFrame,
    window: int,
    choices: int,
    bucket_pieces: int,
    save: Save,
    by_words: bool = False,
) -> DataFrame:
    """Return the byte ranges (`start`, `end`) covered by repeated windows, given texts with occurrence counts.

    Each window has `choices` candidate anchor positions. All occurrences of a window land in the same bucket, so
    the pieces in oversized buckets form an independent corpus, which is searched recursively with fewer choices.

    With `by_words`, byte offsets refer to the word codes. The codes are larger than the text, so they are
    computed on demand.
    """
    split_fn = partial(
        _split_into_pieces, window=window, choices=choices, by_words=by_words
    )
    pieces = save(texts.mapInArrow(split_fn, _PIECES_SCHEMA))
    shared_anchors = save(
        pieces.groupBy("anchor")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    pieces = save(pieces.join(shared_anchors, "anchor", "left_semi"))
    # Any duplicate can represent its group, but the choice must be deterministic across task retries.
    tie_breaker = xxhash64(*_TEXT_KEYS, "start")
    representative_aggs = [
        min_by(name, tie_breaker).alias(name) for name in (*_TEXT_KEYS, "start")
    ]
    representative_aggs += [
        F.min(name).alias(name) for name in ("length", "lead", "anchor")
    ]
    owner = expr(
        "IF(count(owner) = count(*) AND min(owner) = max(owner), min(owner), NULL) AS owner"
    )
    distinct_pieces = pieces.groupBy(*_PIECE_KEYS).agg(
        F.sum("copies").alias("copies"), owner, *representative_aggs
    )
    distinct_pieces = save(_attach_piece_bytes(distinct_pieces, texts, by_words))
    hot_anchors = save(
        distinct_pieces.groupBy("anchor")
        .count()
        .filter((col("count") > bucket_pieces) & lit(choices > 1))
    )

    ranges = (
        distinct_pieces.join(hot_anchors, "anchor", "left_anti")
        .select("anchor", *_PIECE_KEYS, *_OCCURRENCE_COLUMNS, "lead", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor", *_PIECE_KEYS)
        .mapInArrow(partial(_search_buckets, window=window), _RANGES_SCHEMA)
    )
    if not hot_anchors.isEmpty():
        hot_pieces = (
            distinct_pieces.join(hot_anchors, "anchor", "left_semi")
            .select(*_PIECE_KEYS, *_OCCURRENCE_COLUMNS, "data")
            .distinct()
        )
        hot_pieces = save(hot_pieces.toDF(*_TEXT_KEYS, *_OCCURRENCE_COLUMNS, "data"))
        ranges = ranges.union(
            _find_covered_ranges(
                hot_pieces, window, max(choices // _NARROWING, 1), bucket_pieces, save
            )
        )
    return pieces.join(ranges, _PIECE_KEYS).selectExpr(
        *_TEXT_KEYS, "start + first AS start", "start + end AS end"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that touch or overlap. Spans must not be nested, as only neighbours are compared."""
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    closing = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (span.end < get(spans, i + 1).start),
    )
    return zip_with(
        opening,
        closing,
        lambda a, b: struct(a.start.alias("start"), b.end.alias("end")),
    )


def _find_repeated_spans(
    keyed_docs: DataFrame,
    window: int,
    bucket_pieces: int,
    within_documents: bool,
    by_words: bool = False,
) -> DataFrame:
    """Return the maximal `spans` of repeated windows in each text or its word codes, omitting texts with none."""
    owner = "bigint(NULL) AS owner" if within_documents else "doc AS owner"
    texts = keyed_docs.selectExpr(
        *_TEXT_KEYS, "1L AS copies", owner, "binary(row.text) AS data"
    )
    with workspace(keyed_docs.sparkSession) as save:
        ranges = _find_covered_ranges(
            texts, window, window * 2 // 3, bucket_pieces, save, by_words
        )
        spans = sort_array(collect_list(struct("start", "end")))
        return materialize(
            ranges.groupBy(*_TEXT_KEYS).agg(let(spans, _merge_spans).alias("spans"))
        )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    within_documents: bool = True,
    bucket_pieces: int = 1000,
    shared_words: int | None = None,
) -> DataFrame:
    """Add `repeats`: the maximal byte ranges (`start`, `end`) of each text covered by repeated substrings.

    A substring of `min_bytes` UTF-8 bytes is repeated if it also occurs in another document or, with
    `within_documents`, anywhere else under the same id, including overlaps and duplicate rows. Null, empty and
    short texts have no repeats. Ids may be null or duplicated. `bucket_pieces` is the piece count above which a
    bucket is split further and does not affect the result.

    With `shared_words`, a second search adds `shared`: the byte ranges covered by runs of that many words that
    also occur in another document. Words are compared by 64-bit hash, ignoring the whitespace between them.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    if shared_words is not None and shared_words < 1:
        raise ValueError("shared_words must be at least 1")
    doc_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    keyed_docs = wrap_rows(docs, doc=doc_key, variant=F.hash("text").cast("long"))
    repeats = _find_repeated_spans(
        keyed_docs, min_bytes, bucket_pieces, within_documents
    )
    joined = keyed_docs.join(
        repeats.withColumnRenamed("spans", "repeats").hint("shuffle_hash"),
        _TEXT_KEYS,
        "left",
    )
    new_columns = {"repeats": coalesce("repeats", array())}
    if shared_words is not None:
        shared = _find_repeated_spans(
            keyed_docs,
            shared_words * CODE_BYTES,
            bucket_pieces,
            within_documents=False,
            by_words=True,
        )
        joined = joined.join(shared.hint("shuffle_hash"), _TEXT_KEYS, "left")
        new_columns["shared"] = to_text_spans(
            col("row.text"), coalesce("spans", array())
        )
    return unwrap_rows(joined, **new_columns)


def union_spans(spans: Column, other_spans: Column) -> Column:
    """Return the union of two arrays of byte ranges, merging ranges that touch or overlap."""
    all_spans = concat(spans, other_spans)
    # Sorting starts and ends independently preserves coverage and eliminates nested ranges.
    starts = sort_array(all_spans.start)
    ends = sort_array(all_spans.end)
    return let(
        zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))),
        _merge_spans,
    )


def retained_fragments(text: Column, repeats: Column) -> Column:
    """Return the text outside the repeated spans as an array of strings, which may start or end mid-character."""

    def slice_gaps(data: Column) -> Column:
        starts = array_prepend(repeats.end, 0)
        ends = array_append(repeats.start, F.length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return let(coalesce(text, lit("")).cast("binary"), slice_gaps)


def _trim_partial_characters(fragment: Column) -> Column:
    """Trim incomplete UTF-8 sequences from both ends. Decoding as Latin-1 lets the regex match single bytes."""
    partial_char_pattern = r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    trimmed = regexp_replace(
        decode(fragment.cast("binary"), "ISO-8859-1"), partial_char_pattern, ""
    )
    return when(is_valid_utf8(fragment), fragment).otherwise(
        encode(trimmed, "ISO-8859-1").cast("string")
    )


def strip_repeated_spans(text: Column, repeats: Column) -> Column:
    """Remove repeated spans from a text, along with any character split by a span boundary. Nulls stay null."""
    stripped_text = concat_ws(
        "", transform(retained_fragments(text, repeats), _trim_partial_characters)
    )
    return when(size(repeats) > 0, stripped_text).otherwise(text)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, within_documents: bool = True
) -> DataFrame:
    """Remove the spans detected by `find_repeats` from `text` and add a `was_cut` flag.

    Every occurrence is removed, including the first, as is any character split by a span boundary. Fully
    duplicated documents are dropped. Null and empty texts are left unchanged.
    """
    return (
        find_repeats(docs, min_bytes, within_documents)
        .filter(
            "NOT exists(repeats, span -> span.end - span.start = octet_length(text))"
        )
        .withColumns(
            {
                "text": strip_repeated_spans(col("text"), col("repeats")),
                "was_cut": size("repeats") > 0,
            }
        )
    )
