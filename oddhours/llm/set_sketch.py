"""SetSketch (Ertl, 2021): a compact, mergeable sketch for MinHash-style banding and likelihood-based comparison."""

import math
from dataclasses import dataclass

import numpy as np

from oddhours.llm.arrays import splitmix64

_MAX_POINTS = 1 << 17
_GRID = np.linspace(0, 1, 51)


@dataclass(frozen=True)
class SetSketch:
    """A sketch in which each element draws an exponential value with the given `rate` for every register.

    Each register stores its minimum value as a 16-bit truncated logarithm to `base`. With a base near 1,
    register collisions are almost as informative as MinHash collisions.
    """

    registers: int = 240
    base: float = 1.001
    rate: float = 20.0

    def sketch(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of registers per set of hashed elements. Empty sets produce all zeros.

        Each element's values are drawn in ascending order, with exponential spacings, and assigned to random
        registers. Sampling can therefore stop once an element's values exceed its set's largest register minimum,
        which takes one or two draws for a large set.
        """
        sizes = np.diff(offsets)
        minima = np.full((len(sizes), self.registers), np.inf)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        last_values = np.zeros(len(elements))
        num_drawn = 0
        while len(elements):
            count = max(min(num_drawn // 2, _MAX_POINTS // len(elements)), 1)
            bits = splitmix64(
                elements
                + splitmix64(np.arange(num_drawn, num_drawn + count, dtype=np.uint64))[
                    :, None
                ]
            )
            uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
            spacings = np.log(uniform) * (-1 / (self.rate * self.registers))
            spacings[0] += last_values
            values = np.cumsum(spacings, axis=0) if count > 1 else spacings
            registers = (bits.view(np.int64) & 0xFFFFFF) * self.registers >> 24
            np.minimum.at(
                minima.ravel(),
                (registers + set_ids * self.registers).ravel(),
                values.ravel(),
            )
            active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
            elements = elements[active]
            set_ids = set_ids[active]
            last_values = values[-1, active]
            num_drawn = num_drawn + count
        return np.clip(
            np.floor(1 - np.log(minima) / math.log(self.base)), 0, 0xFFFF
        ).astype(np.uint16)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def log_likelihood(
        self,
        similarity: np.ndarray,
        n_greater: np.ndarray,
        n_less: np.ndarray,
        size_fraction: np.ndarray,
    ):
        """Return the log-likelihood of a Jaccard similarity, given how many registers are greater or less in one sketch.

        `size_fraction` is the size of that sketch's set divided by the sum of both set sizes.
        """

        def exceedance_probability(excess: np.ndarray) -> np.ndarray:
            return -np.log1p(-np.maximum(excess, 0) * (1 - 1 / self.base)) / math.log(
                self.base
            )

        p_greater = exceedance_probability(
            size_fraction - (1 - size_fraction) * similarity
        )
        p_less = exceedance_probability(1 - size_fraction - size_fraction * similarity)
        outcomes = (
            (n_greater, p_greater),
            (n_less, p_less),
            (self.registers - n_greater - n_less, 1 - p_greater - p_less),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in outcomes
        )

    def estimate(
        self, n_greater: np.ndarray, n_less: np.ndarray, size_fraction: np.ndarray
    ) -> np.ndarray:
        """Return each pair's maximum-likelihood similarity within the range that its set sizes allow."""
        grid = np.outer(
            _GRID,
            np.minimum(size_fraction, 1 - size_fraction)
            / np.maximum(size_fraction, 1 - size_fraction),
        )
        return grid[
            self.log_likelihood(grid, n_greater, n_less, size_fraction).argmax(axis=0),
            np.arange(len(size_fraction)),
        ]

    def may_reach(
        self,
        threshold: float,
        n_greater: np.ndarray,
        n_less: np.ndarray,
        size_fraction: np.ndarray,
        risk: float,
    ):
        """Flag pairs a likelihood-ratio test cannot place below `threshold`, at a false negative rate of about `risk`."""
        estimate = self.estimate(n_greater, n_less, size_fraction)
        log_ratio = self.log_likelihood(
            estimate, n_greater, n_less, size_fraction
        ) - self.log_likelihood(threshold, n_greater, n_less, size_fraction)
        return (estimate >= threshold) | (log_ratio <= -math.log(risk))
