"""Pigeonhole signatures for set similarity joins (Deng, Li, Wen and Feng, 2015).

For two sets that meet the similarity threshold, their sizes bound the number of tokens in which they differ (the
Hamming distance). For each size band, the token universe is hashed into more segments than that bound, so the sets
agree on at least one segment. More generally, a set may allocate 0, 1 or 2 units to each segment, totalling its bound
plus one. Any matching set then equals it in a segment with 1 unit, or differs by at most one token in a segment with 2.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np

from quotelake.llm.arrays import (
    mix,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    sum_by_group,
)

BAND_GROWTH = Fraction(3, 2)
# Fraction of extra segments beyond the minimum, so a set can skip its empty or high-frequency ones at no cost.
SPARE_SEGMENTS = 0.15


@dataclass(frozen=True)
class Segments:
    """Non-empty sets partitioned into segments. A *posting* is a set's entry in its own size band or the one below."""

    sets: np.ndarray
    """Set index of each posting. Postings of the same set are contiguous."""
    allowances: np.ndarray
    """Maximum Hamming distance between each posting and a matching set."""
    bands: np.ndarray
    counts: np.ndarray
    """Number of segments in each posting."""

    @classmethod
    def of(cls, sizes: np.ndarray, threshold: Fraction) -> Self:
        """Assign each set to every band that can hold a match of its size or less. Pairs match in the lower band."""
        num, den = threshold.as_integer_ratio()
        upper_bounds = [1]
        while upper_bounds[-1] < sizes.max(initial=1):
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(BAND_GROWTH, 1 / threshold))
            )
        upper_bounds = np.array(upper_bounds)

        sizes = sizes.astype(np.int64)
        own_band = np.searchsorted(upper_bounds, sizes)
        min_band = np.searchsorted(upper_bounds, -(-sizes * num // den))
        sets = parent_indices(own_band - min_band + 1)
        bands = own_band[sets] - local_indices(own_band - min_band + 1)
        max_match_sizes = np.where(
            bands == own_band[sets], sizes[sets] * den // num, upper_bounds[bands]
        )
        max_distances = (sizes[sets] + max_match_sizes) * (den - num) // (den + num)
        counts = np.ceil(
            (1 + SPARE_SEGMENTS) * (upper_bounds * (den - num) // num + 1)
        ).astype(np.int64)
        return cls(sets, max_distances, bands, counts[bands])

    @property
    def postings(self) -> np.ndarray:
        """Posting index of each segment."""
        return parent_indices(self.counts)

    def contents(
        self, tokens: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's signature (an additive hash), every posting's tokens, and each token's segment."""
        lengths = sizes[self.sets]
        tokens = tokens[
            np.repeat(lengths_to_offsets(sizes)[self.sets], lengths)
            + local_indices(lengths)
        ]
        local_segments = (tokens >> np.uint64(33)).astype(np.int64) * np.repeat(
            self.counts, lengths
        ) >> 31
        segments = (
            np.repeat(lengths_to_offsets(self.counts)[:-1], lengths) + local_segments
        )
        signatures = mix(
            (self.bands[self.postings] << 40 | local_indices(self.counts)).astype(
                np.uint64
            )
        )
        np.add.at(signatures, segments, tokens)
        return signatures, tokens, segments

    def may_have_partners(self, signature_counts: np.ndarray) -> np.ndarray:
        """Return the sets with too few unique segments to rule out a match, given each signature's frequency."""
        n_unique = sum_by_group(self.postings, signature_counts == 1, len(self.sets))
        return np.unique(self.sets[n_unique <= self.allowances])

    def allocate(self, first_costs: np.ndarray, second_costs: np.ndarray) -> np.ndarray:
        """Greedily allocate units to segments, by the number of candidates that their first and second units add."""
        costs = np.column_stack(
            [first_costs, np.maximum(first_costs, second_costs)]
        ).ravel()
        postings = parent_indices(2 * self.counts)
        cheapest = np.lexsort((costs, postings))[
            local_indices(2 * self.counts) <= self.allowances[postings]
        ]
        return np.bincount(cheapest // 2, minlength=len(first_costs))


class SegmentIndex:
    """One shard of two inverted indexes: exact segment signatures, and their one-token deletion variants."""

    def __init__(
        self, tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> None:
        self._segments = Segments.of(sizes, threshold)
        exact_signatures, tokens, self._segment_of_token = self._segments.contents(
            tokens, sizes
        )
        signatures = np.concatenate(
            [exact_signatures, exact_signatures[self._segment_of_token] - tokens]
        )
        self.keys, inverse = np.unique(signatures, return_inverse=True)
        self._whole, self._reduced = np.split(inverse, [len(exact_signatures)])
        self._set_of_segment = self._segments.sets[self._segments.postings]

    def list_lengths(self) -> list[np.ndarray]:
        """Count this shard's entries per key in each of the two indexes."""
        return [
            np.bincount(ids, minlength=len(self.keys)).astype(np.int32)
            for ids in (self._whole, self._reduced)
        ]

    def popularity(self, exact_counts: np.ndarray) -> np.ndarray:
        """Return each set's token-weighted mean log2 segment frequency. An original outscores its near-duplicates."""
        sets = self._set_of_segment[self._segment_of_token]
        return np.bincount(
            sets, np.log2(exact_counts[self._whole])[self._segment_of_token]
        ) / np.bincount(sets)

    def entries(
        self, exact_counts: np.ndarray, deletion_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the index entries that can produce candidate pairs, given inverted list lengths across all shards.

        Returns each entry's list key, its set index, and whether the set probes the list or is only indexed in it.
        """
        exact = self._whole
        deletion = self._reduced
        segment = self._segment_of_token
        neighbour_counts = deletion_counts[exact] + sum_by_group(
            segment, exact_counts[deletion], len(exact)
        )
        units = self._segments.allocate(exact_counts[exact] - 1, neighbour_counts)
        sets = self._set_of_segment
        token_sets = self._set_of_segment[segment]

        def select(
            mask: np.ndarray,
            list_keys: np.ndarray,
            set_ids: np.ndarray,
            is_probe: np.ndarray | bool,
        ) -> tuple:
            return (
                list_keys[mask],
                set_ids[mask],
                np.broadcast_to(is_probe, len(mask))[mask],
            )

        # Lists in the deletion index are keyed by the bitwise complement of the signature.
        exact_keys = self.keys[exact]
        deletion_keys = self.keys[deletion]
        entry_groups = (
            select(
                exact_counts[exact] + deletion_counts[exact] > 1,
                exact_keys,
                sets,
                (units > 0) & (exact_counts[exact] > 1),
            ),
            select(exact_counts[deletion] > 0, ~deletion_keys, token_sets, False),
            select(
                (units == 2) & (deletion_counts[exact] > 0), ~exact_keys, sets, True
            ),
            select(
                (units[segment] == 2) & (exact_counts[deletion] > 0),
                deletion_keys,
                token_sets,
                True,
            ),
        )
        return tuple(map(np.concatenate, zip(*entry_groups, strict=True)))
