"""Split fingerprints into bit segments so that near matches can be found with an equi-join."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

MAX_KEY_SEGMENTS = 5


@dataclass(frozen=True)
class Segmentation:
    """A split of a fingerprint into ``max_distance + key_segments`` segments.

    Fingerprints within Hamming distance ``max_distance`` match on at least ``key_segments`` of them.
    """

    n_bits: int
    max_distance: int
    key_segments: int

    @classmethod
    def for_buckets(
        cls, n_bits: int, max_distance: int, n_buckets: float
    ) -> Segmentation:
        """Return the segmentation with the fewest join keys that each have at least ``n_buckets`` possible values.

        Keys span at most ``MAX_KEY_SEGMENTS`` segments. The choice does not affect which pairs are found.
        """
        if not 0 <= max_distance <= n_bits - MAX_KEY_SEGMENTS:
            raise ValueError(
                f"max_distance must lie between 0 and {n_bits - MAX_KEY_SEGMENTS}."
            )
        candidates = (
            k
            for k in range(1, MAX_KEY_SEGMENTS)
            if 2 ** (n_bits * k / (max_distance + k)) >= n_buckets
        )
        return cls(n_bits, max_distance, next(candidates, MAX_KEY_SEGMENTS))

    @property
    def masks(self) -> list[int]:
        """The bitmask of each segment."""
        n_segments = self.max_distance + self.key_segments
        offsets = [self.n_bits * i // n_segments for i in range(n_segments + 1)]
        return [(1 << end) - (1 << start) for start, end in zip(offsets, offsets[1:])]

    @property
    def keys(self) -> list[tuple[int, ...]]:
        """All combinations of segment indices used as join keys."""
        return list(combinations(range(len(self.masks)), self.key_segments))

    @property
    def key_masks(self) -> list[int]:
        """The bitmask of each join key, as a signed 64-bit integer."""
        unsigned_masks = [
            sum(self.masks[segment] for segment in key) for key in self.keys
        ]
        return [mask - (mask >> 63 << 64) for mask in unsigned_masks]
