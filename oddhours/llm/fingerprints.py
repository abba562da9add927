"""Compact document fingerprints using one-permutation MinHash, implemented with built-in Spark expressions.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and Zhang, 2012).
Empty bins are filled from non-empty ones by optimal densification (Shrivastava, 2017), and only the lowest
bits of each bin are stored, as in b-bit MinHash (Li and König, 2010).
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_entries,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from oddhours.llm.columns import let, window_starts, split_words

# Most empty bins find a non-empty bin within this many probes; the rest fall back to scanning all bins.
_EARLY_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """MinHash fingerprint generator. Fingerprints are comparable only if computed with the same settings."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole 64-bit words"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute a text's fingerprint as a bit-packed array of longs, normalising case and whitespace.

        A text shorter than one shingle, even one with no words, is treated as a single shingle.
        """

        def hash_shingles(words: Column) -> Column:
            width = self.shingle_words
            return transform(
                window_starts(words, width),
                lambda start: xxhash64(lit(self.seed), F.slice(words, start, width)),
            )

        hashes = sort_array(let(split_words(lower(text)), hash_shingles))
        return let(let(let(hashes, self._bin_minima), self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints.

        The fraction of matching bins is corrected for chance collisions in the few bits stored per bin.
        """
        low_bit_mask = lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def add_mismatches(acc: Column, diff: Column) -> Column:
            folded_diff = diff
            for shift in range(1, self.bits):
                folded_diff = folded_diff.bitwiseOR(shiftrightunsigned(diff, shift))
            return acc + bit_count(folded_diff.bitwiseAND(low_bit_mask))

        mismatches = aggregate(
            zip_with(left, right, lambda a, b: a.bitwiseXOR(b)), lit(0), add_mismatches
        )
        return greatest(1 - mismatches / (self.bins * (1 - 0.5**self.bits)), lit(0.0))

    def _bin_of(self, value: Column) -> Column:
        return shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null. The top bits select the bin, so sorted hashes are grouped by bin."""

        def to_bin_array(min_by_bin: Column) -> Column:
            return transform(
                sequence(lit(0), lit(self.bins - 1)), lambda bin_: min_by_bin[bin_]
            )

        minima = F.filter(
            hashes,
            lambda value, i: ~self._bin_of(value).eqNullSafe(
                self._bin_of(get(hashes, i - 1))
            ),
        )
        return let(
            map_from_entries(
                transform(minima, lambda value: struct(self._bin_of(value), value))
            ),
            to_bin_array,
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own random probe order, fixed across texts."""
        rng = random.Random(self.seed)
        probe_orders = [
            sorted(range(self.bins), key=lambda _: rng.random())
            for _ in range(self.bins)
        ]
        probes = from_json(lit(str(probe_orders)), "array<array<int>>")

        def find_first_non_null(bins: Column) -> Column:
            return get(
                minima, get(F.filter(bins, lambda bin_: minima[bin_].isNotNull()), 0)
            )

        def fill_bin(bin_min: Column, order: Column) -> Column:
            return coalesce(
                bin_min,
                find_first_non_null(F.slice(order, 1, _EARLY_PROBES)),
                find_first_non_null(order),
            )

        return zip_with(minima, probes, fill_bin)

    def _packed(self, values: Column) -> Column:
        """Pack the low bits of each bin into 64-bit words.

        Values are rehashed with their bin index so that bins filled from the same source collide independently.
        """
        bins_per_word = 64 // self.bits

        def append_bin(word: Column, bin_: Column) -> Column:
            return shiftleft(word, self.bits).bitwiseOR(
                xxhash64(values[bin_], bin_).bitwiseAND(2**self.bits - 1)
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)),
            lambda start: aggregate(
                sequence(start, start + bins_per_word - 1),
                lit(0).cast("long"),
                append_bin,
            ),
        )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        concat_ws("", transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")))
    )


def add_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a `fingerprint` column to the documents, without a shuffle.

    Identical texts get identical fingerprints; null, empty and blank texts all share the same one. The cost
    per document is O(n log n) in its word count.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(col("text")))
