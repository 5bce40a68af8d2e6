"""Keyed permutation of ``range(size)`` for any size, using a Feistel network (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

T = TypeVar("T")

FEISTEL_ROUNDS = 10


@dataclass(frozen=True, repr=False)
class FeistelCipher:
    """Format-preserving cipher with an independent permutation for each ``secret``, ``tweak`` and domain size."""

    secret: bytes
    tweak: str

    def substitute(self, value: int, size: int) -> int:
        """Return the successor of ``value`` in the keyed order: a bijection with no fixed points if ``size > 1``."""
        return self._walk((self._walk(value, size, 1) + 1) % size, size, -1)

    def substitute_each(
        self, values: Sequence[T], alphabets: Sequence[Sequence[T]]
    ) -> list[T]:
        """Substitute ``values`` as a single mixed-radix number, keeping each value within its own alphabet."""
        number, size = 0, 1
        for value, alphabet in zip(values, alphabets, strict=True):
            number = number + size * alphabet.index(value)
            size = size * len(alphabet)
        number = self.substitute(number, size)
        substitutes = []
        for alphabet in alphabets:
            number, index = divmod(number, len(alphabet))
            substitutes.append(alphabet[index])
        return substitutes

    def _walk(self, value: int, size: int, direction: int) -> int:
        """Cycle-walk: encrypt or decrypt over the smallest enclosing square domain until the result is below ``size``."""
        modulus = math.isqrt(size - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 16
        prefix = hashlib.sha256(self.secret).digest() + f"{self.tweak}:{size}".encode()
        while True:
            halves = list(divmod(value, modulus))
            for round_idx in range(FEISTEL_ROUNDS)[::direction]:
                digest = hashlib.shake_256(
                    prefix + f":{round_idx}:{halves[1 - round_idx % 2]}".encode()
                ).digest(n_bytes)
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + direction * int.from_bytes(digest, "big")
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size:
                return value
