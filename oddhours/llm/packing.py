"""Pack documents into training sequences with little padding, splitting only those longer than one sequence."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from oddhours.llm.arrays import (
    to_binary_array,
    iter_groups,
    lengths_to_offsets,
    chunk_by_bytes,
    concat_ranges,
)
from oddhours.llm.bin_search import best_fit_decreasing, exchange_items
from oddhours.llm.columns import unwrap_rows, wrap_rows
from oddhours.llm.tokenizing import WordEncoder, read_tokenizer

# Larger chunks have a higher proportion of repeated words, which makes encoding cheaper.
_CHUNK_BYTES = 40 << 20


def _split_documents(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(definition)
    for batch in batches:
        row_offset = 0
        for ids, offsets in chain.from_iterable(
            map(encoder.encode, chunk_by_bytes(batch["text"], _CHUNK_BYTES))
        ):
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_ends = (
                doc_lengths[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            piece_lengths = np.minimum(piece_ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices + row_offset),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_ends - piece_lengths,
                    "length": piece_lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(piece_lengths)),
                }
            )
            row_offset += len(doc_lengths)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Path | str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of `capacity`; only the first may be shorter.

    Each row has `doc_id`, `piece`, `start`, `length`, and the token `ids` as little-endian unsigned 32-bit integers.
    A null or empty text produces only `end_id`. Every input row is a separate document, regardless of its id.
    """
    split_fn = partial(
        _split_documents,
        definition=read_tokenizer(tokenizer),
        capacity=capacity,
        end_id=end_id,
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        split_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def _pack_shards(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    for shard in iter_groups(batches, ["shard"]):
        lengths = shard["length"].to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"a piece must have 1 to {capacity} tokens")
        bins = exchange_items(best_fit_decreasing(lengths.tolist(), capacity), capacity)
        slot_lengths = np.concatenate(bins)
        slot_counts = [len(items) for items in bins]
        bin_indices = np.repeat(np.arange(len(bins)), slot_counts)
        global_offsets = lengths_to_offsets(slot_lengths)
        offsets = (
            global_offsets[:-1]
            - global_offsets[lengths_to_offsets(slot_counts)[bin_indices]]
        )
        # Bin packing only tracks lengths, so assign the k-th shortest piece to the k-th shortest slot.
        slot_indices = np.empty(len(slot_lengths), np.int64)
        slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(
            slot_lengths, kind="stable"
        )
        base_id = shard["shard"][0].as_py() << 32
        yield pa.record_batch(
            {
                "row": shard["row"],
                "sequence_id": base_id + bin_indices[slot_indices],
                "offset": offsets[slot_indices],
            }
        )


def pack_pieces(pieces: DataFrame, shards: int, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`. Every sequence is filled from 0 without gaps.

    Pieces are hash-partitioned on all columns into `shards` and packed per shard. Each shard has the same length
    distribution as the full dataset, so sharding costs about one extra sequence per shard. Packing is deterministic.
    """
    hashed = wrap_rows(pieces, length=col("length").cast("long"), lot=xxhash64("*"))
    schema = (
        StructType([hashed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = (
        hashed.withColumn("shard", pmod("lot", lit(shards)))
        .repartition("shard")
        .sortWithinPartitions("shard", "lot")
        .mapInArrow(partial(_pack_shards, capacity=capacity), schema)
    )
    return unwrap_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def estimate_num_shards(
    docs: DataFrame, capacity: int = 2048, pieces_per_shard: int = 16_000
) -> int:
    """Return a shard count that keeps the expected size within `pieces_per_shard`, even if every byte is a token."""
    max_pieces = docs.select(
        F.sum(floor(coalesce(octet_length("text"), lit(0)) / capacity) + 1)
    ).first()[0]
    return math.ceil((max_pieces or 1) / pieces_per_shard)


def pack_documents(
    docs: DataFrame, tokenizer: Path | str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Run `tokenize_into_pieces` and assign each piece a sequence and offset. Empty input produces no sequences."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer, capacity, end_id),
        estimate_num_shards(docs, capacity),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
