"""Find groups of near-duplicate documents with SetSketch LSH, verifying matches on full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match on a whole band of registers share an LSH bucket.
3. A document's `home` is the minimum id in any of its buckets. Documents with the same `home` are hash-partitioned
   into blocks of bounded size, and a task clusters each block with a likelihood test followed by exact verification.
   A few documents (`guests`) are replicated to every block of a `home`, so even the largest group of near
   duplicates is connected in linear time.
4. Buckets that still span several groups and blocks are searched exhaustively, in tiles of bounded size.

Tasks return only enough edges to connect the groups, never all pairs.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    substring,
    xxhash64,
)

from oddhours.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    distinct,
    iter_groups,
    lengths_to_offsets,
    chunk_by_bytes,
    concat_ranges,
    segment_sums,
    splitmix64,
    rebatch_by_group,
)
from oddhours.llm.columns import unwrap_rows, wrap_rows
from oddhours.llm.components import find_connected_components, apply_group_merges
from oddhours.llm.set_sketch import SetSketch
from oddhours.llm.shingles import shingle_sets
from oddhours.operators.joins import broadcast_if_small
from oddhours.operators.ranking import top_n_per_group
from oddhours.sources.scratch import Save, materialize, workspace

_CHUNK_BYTES = 1 << 18
_GUESTS = 8
_BUCKET_TILE_KEYS = ["bucket", "row", "column"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and search parameters for near-duplicate detection.

    A pair exactly on the threshold is missed by all bands with probability (1 - threshold ** band_registers) **
    bands, five in a million by default, and by the likelihood test with probability about `risk`. `tile_documents`
    and `tile_shingles` limit how much a task compares at once and have no effect on the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_registers: int = 6
    risk: float = 1e-6
    tile_documents: int = 256
    tile_shingles: int = 250_000

    @property
    def sketcher(self) -> SetSketch:
        """A SetSketch with enough registers for all bands."""
        return SetSketch(self.bands * self.band_registers)

    def is_reached(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard threshold, using exact integer arithmetic."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return overlaps * (numerator + denominator) >= size_sums * numerator

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching registers for a candidate pair, from Hoeffding's inequality."""
        n_registers = self.sketcher.registers
        return self.threshold * n_registers - math.sqrt(
            -math.log(self.risk) * n_registers / 2
        )


class _Tile:
    """A batch of documents that a task compares at once, addressed by row index."""

    def __init__(self, rows: pa.RecordBatch, similarity: SimilarityConfig) -> None:
        self._rows = rows
        self._similarity = similarity
        self._sizes = rows["n_shingles"].to_numpy()
        self._registers = (
            to_byte_buffer(rows["sketch"])[0].view(np.uint16).reshape(len(rows), -1)
        )

    def plausible(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that could match the document at `index`, based on set sizes and sketches."""
        similarity = self._similarity
        registers = self._registers
        sizes = self._sizes
        size_mask = similarity.is_reached(
            np.minimum(sizes[candidates], sizes[index]),
            sizes[candidates] + sizes[index],
        )
        n_equal = (registers[candidates] == registers[index]).sum(axis=1)
        candidates = candidates[size_mask & (n_equal >= similarity.least_agreement)]
        if not len(candidates):
            return candidates
        n_greater, n_less = (
            compare(registers[candidates], registers[index]).sum(axis=1)
            for compare in (np.greater, np.less)
        )
        size_fraction = sizes[candidates] / (sizes[candidates] + sizes[index])
        return candidates[
            similarity.sketcher.may_reach(
                similarity.threshold, n_greater, n_less, size_fraction, similarity.risk
            )
        ]

    def linked(self, groups: np.ndarray) -> np.ndarray:
        """Merge groups that contain similar sets and return each document's group. Same-group pairs are skipped."""
        vocabulary, shingles = distinct(self._rows["shingles"].flatten().to_numpy())
        groups = groups.copy()
        sizes = self._sizes
        offsets = lengths_to_offsets(self._sizes)
        for index in range(len(groups) - 1):
            candidates = self.plausible(
                index, index + np.flatnonzero(groups[index:] != groups[index])
            )
            if len(candidates):
                in_doc = np.zeros(len(vocabulary), np.int32)
                in_doc[shingles[offsets[index] : offsets[index + 1]]] = 1
                overlaps = segment_sums(
                    in_doc[
                        shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                    ],
                    lengths_to_offsets(sizes[candidates]),
                )
                matches = candidates[
                    self._similarity.is_reached(
                        overlaps.astype(np.int64), sizes[candidates] + sizes[index]
                    )
                ]
                groups_to_merge = groups[np.append(matches, index)]
                groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
        return groups


def _cluster_block_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Label each document with the minimum id of its connected component within the block."""
    for batch in rebatch_by_group(batches, ["block"]):
        groups = [
            _Tile(rows, similarity).linked(rows["doc_id"].to_numpy())
            for rows in iter_groups([batch], ["block"])
        ]
        yield batch.select(["doc_id", "block", "is_guest"]).append_column(
            "group", pa.array(np.concatenate(groups))
        )


def _find_candidate_blocks(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a tile's (doc_id, block) pairs, where another block contains a candidate match from a different group."""
    ids, groups, blocks, parts = (
        rows[name].to_numpy() for name in ("doc_id", "group", "block", "part")
    )
    smaller, larger = sorted(
        (np.flatnonzero(parts == rows[side][0].as_py()) for side in ("row", "column")),
        key=len,
    )
    tile = _Tile(rows, similarity)
    for index in smaller:
        candidates = tile.plausible(
            index,
            larger[
                (groups[larger] != groups[index]) & (blocks[larger] != blocks[index])
            ],
        )
        yield from zip(repeat(int(ids[index])), set(blocks[candidates].tolist()))
        yield from zip(ids[candidates].tolist(), repeat(int(blocks[index])))


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidate blocks, deduplicated locally because many bands produce the same ones."""
    for batch in rebatch_by_group(batches, _BUCKET_TILE_KEYS):
        blocks_by_doc = defaultdict(set)
        for rows in iter_groups([batch], _BUCKET_TILE_KEYS):
            for doc_id, block in _find_candidate_blocks(rows, similarity):
                blocks_by_doc[doc_id].add(block)
        if blocks_by_doc:
            yield pa.record_batch(
                {
                    "doc_id": list(blocks_by_doc),
                    "partners": list(map(list, blocks_by_doc.values())),
                }
            )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield an edge (`a`, `b`) from each group in a tile to the group that it merges into."""
    for rows in iter_groups(batches, ["row", "column"]):
        groups, first_indices = np.unique(rows["group"], return_index=True)
        yield pa.record_batch(
            {
                "a": groups,
                "b": _Tile(rows, similarity).linked(rows["group"].to_numpy())[
                    first_indices
                ],
            }
        )


def _sketch_column(text: Column, similarity: SimilarityConfig) -> Column:
    """Return a struct of a text's `n_shingles`, a 128-bit shingle set digest (`high`, `low`), and its `sketch`."""

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, similarity.shingle_words)
        registers = similarity.sketcher.sketch(shingles, offsets)
        digest = [
            segment_sums(values, offsets).view(np.int64)
            for values in (splitmix64(shingles), splitmix64(~shingles))
        ]
        sketches = to_binary_array(
            registers, np.arange(len(texts) + 1) * registers.shape[1]
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), *digest, sketches],
            ["n_shingles", "high", "low", "sketch"],
        )

    @arrow_udf("n_shingles long, high long, low long, sketch binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_chunk(chunk) for chunk in chunk_by_bytes(texts, _CHUNK_BYTES)]
        )

    return sketch_texts(text)


def _shingle_set_column(text: Column, similarity: SimilarityConfig) -> Column:
    """Return a text's full set of shingles."""

    @arrow_udf("array<long>")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        sets = (
            shingle_sets(chunk, similarity.shingle_words)
            for chunk in chunk_by_bytes(texts, _CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, values.view(np.int64))
                for values, offsets in sets
            ]
        )

    return shingle_texts(text)


def _find_shared_buckets(
    sketches: DataFrame, similarity: SimilarityConfig, save: Save
) -> DataFrame:
    """Return every `doc_id` in each `bucket` with two or more members, with the bucket's minimum id as `least`."""
    width = 2 * similarity.band_registers
    keys = [
        xxhash64(lit(band), substring("sketch", band * width + 1, width))
        for band in range(similarity.bands)
    ]
    banded = sketches.select("doc_id", explode(array(*keys)).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("least"), count("*").alias("members")
    )
    return save(
        banded.join(
            broadcast_if_small(save(buckets.filter("members > 1").drop("members"))),
            "bucket",
        )
    )


def _build_candidates(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the documents that share any bucket, each with its `home`, `sketch` and `shingles`."""
    candidate_sketches = (
        members.groupBy("doc_id")
        .agg(F.min("least").alias("home"))
        .join(sketches, "doc_id")
    )
    return (
        texts.join(candidate_sketches.hint("shuffle_hash"), ["doc_id", "variant"])
        .dropDuplicates(["doc_id", "variant"])
        .select(
            "doc_id",
            "home",
            "n_shingles",
            "sketch",
            _shingle_set_column(col("text"), similarity).alias("shingles"),
        )
    )


def _repartition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def _cluster_within_blocks(
    candidates: DataFrame, similarity: SimilarityConfig, save: Save
) -> DataFrame:
    """Assign each candidate a `block`, and a `group` based on the matches found within blocks."""
    load = greatest(
        count("*") / similarity.tile_documents,
        F.sum("n_shingles") / similarity.tile_shingles,
    )
    sampled_ids = array_distinct(
        array(*(min_by("doc_id", xxhash64("doc_id", lit(n))) for n in range(_GUESTS)))
    )
    block_counts = candidates.groupBy("home").agg(
        least(ceil(load), count("*")).alias("blocks"), sampled_ids.alias("guests")
    )
    skewed_keys = save(block_counts.filter("blocks > 1"))
    replica_ids = skewed_keys.selectExpr("explode(guests) AS doc_id", "home", "blocks")

    salted = candidates.join(
        broadcast_if_small(skewed_keys.drop("guests")), "home", "left"
    ).selectExpr(
        "*",
        "pmod(xxhash64(doc_id), coalesce(blocks, 1)) AS number",
        "false AS is_guest",
    )
    replicas = candidates.drop("home").join(broadcast_if_small(replica_ids), "doc_id")
    replicas = replicas.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS number", "true AS is_guest"
    )
    blocks = _repartition_and_sort(
        salted.unionByName(replicas).withColumn("block", xxhash64("home", "number")),
        "block",
    )
    schema = "doc_id long, block long, is_guest boolean, group long"
    grouped = save(
        blocks.mapInArrow(
            partial(_cluster_block_batches, similarity=similarity), schema
        )
    )
    replica_groups = grouped.join(
        broadcast_if_small(replica_ids), "doc_id", "left_semi"
    )
    replica_edges = replica_groups.selectExpr("doc_id AS a", "group AS b")
    return save(
        apply_group_merges(
            grouped.filter("NOT is_guest").drop("is_guest"),
            find_connected_components(replica_edges, save),
        )
    )


def _partition_by_tile(rows: DataFrame, own: str, *within: str) -> DataFrame:
    """Repartition and sort by the `within` columns and the unordered pair of the `own` and `partner` columns."""
    tiled = rows.withColumns(
        {"row": least(own, "partner"), "column": greatest(own, "partner")}
    )
    return _repartition_and_sort(tiled, *within, "row", "column")


def _find_cross_block_edges(
    members: DataFrame,
    candidates: DataFrame,
    groups: DataFrame,
    similarity: SimilarityConfig,
    save: Save,
) -> DataFrame:
    """Return edges (`a`, `b`) between matching groups that share a bucket.

    Members of a bucket's largest group (`lead`) need not be compared with each other. Sketches identify each
    document's candidate blocks, so its full shingle set is shuffled once per block rather than once per pair.
    """
    members = members.join(broadcast_if_small(groups), "doc_id")
    unresolved_buckets = save(
        members.groupBy("bucket", "group")
        .agg(
            count("*").alias("size"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            max_by("group", "size").alias("lead"),
            ceil((F.sum("size") - F.max("size")) / similarity.tile_documents).alias(
                "other_parts"
            ),
            ceil(F.max("size") / similarity.tile_documents).alias("lead_parts"),
            (F.min("low") < F.max("high")).alias("spans_blocks"),
        )
        .filter("other_parts > 0 AND spans_blocks")
    )
    part_expr = "IF(group = lead, other_parts + pmod(xxhash64(doc_id), lead_parts), pmod(xxhash64(doc_id), other_parts))"
    partner_expr = (
        "explode(sequence(0, other_parts + IF(group = lead, 0, lead_parts) - 1))"
    )
    return (
        members.join(broadcast_if_small(unresolved_buckets), "bucket")
        .join(candidates.select("doc_id", "n_shingles", "sketch"), "doc_id")
        .selectExpr("*", f"{part_expr} AS part", f"{partner_expr} AS partner")
        .transform(_partition_by_tile, "part", "bucket")
        .mapInArrow(
            partial(_screen_tiles, similarity=similarity),
            "doc_id long, partners array<long>",
        )
        .groupBy("doc_id")
        .agg(array_distinct(flatten(collect_list("partners"))).alias("partners"))
        .join(candidates, "doc_id")
        .join(broadcast_if_small(groups), "doc_id")
        .selectExpr("* EXCEPT (partners)", "explode(partners) AS partner")
        .transform(_partition_by_tile, "block")
        .mapInArrow(partial(_verify_tiles, similarity=similarity), "a long, b long")
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `doc_id` with the hash of its selected text (`variant`), its `n_shingles` and its `component_id`."""
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS variant", "text"
    )
    with workspace(docs.sparkSession) as save:
        sketched = texts.withColumn("set", _sketch_column(col("text"), similarity))
        variant_sketches = sketched.select("doc_id", "variant", "set.*")
        doc_sketches = top_n_per_group(
            save(variant_sketches), ["doc_id"], [desc("n_shingles"), col("variant")], 1
        )
        unique_sketches = save(
            top_n_per_group(
                doc_sketches.filter("n_shingles > 0"),
                ["high", "low"],
                [col("doc_id")],
                1,
            )
        )
        members = _find_shared_buckets(unique_sketches, similarity, save)
        candidates = save(
            _build_candidates(members, unique_sketches, texts, similarity)
        )
        groups = _cluster_within_blocks(candidates, similarity, save)
        merges = find_connected_components(
            _find_cross_block_edges(members, candidates, groups, similarity, save), save
        )
        grouped = (
            doc_sketches.join(
                unique_sketches.selectExpr("high", "low", "doc_id AS first"),
                ["high", "low"],
                "left",
            )
            .join(
                broadcast_if_small(groups.selectExpr("doc_id AS first", "group")),
                "first",
                "left",
            )
            .selectExpr(
                "doc_id",
                "variant",
                "n_shingles",
                "coalesce(group, first, doc_id) AS group",
            )
        )
        return materialize(
            apply_group_merges(grouped, merges).withColumnRenamed(
                "group", "component_id"
            )
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id`, with `n_shingles`, `component_id` and a `kept` flag for the group's representative.

    `component_id` is the minimum id in the connected component. A null or blank text has no shingles and no matches.
    Rows that share an id count as one document, using the text with the most shingles. Rows with a null id are dropped.
    """
    return _assign_components(docs, similarity).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group found by `find_near_duplicates`, plus all rows with a null id."""
    representatives = (
        _assign_components(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id", "variant")
    )
    keyed = wrap_rows(docs, doc_id=col("doc_id"), variant=xxhash64("text"))
    deduplicated = keyed.join(
        representatives, ["doc_id", "variant"], "left_semi"
    ).dropDuplicates(["doc_id", "variant"])
    return unwrap_rows(deduplicated).union(docs.filter("doc_id IS NULL"))
