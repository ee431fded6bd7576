"""Keyed permutations over arbitrary integer ranges (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class Feistel:
    """A Feistel network on pairs of residues, with keyed BLAKE2 as its round function."""

    def __init__(self, key: bytes):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.blake2b(key).digest()

    def permute(self, value: int, size: int, tweak: str, inverse: bool = False) -> int:
        """Permute ``value`` within ``range(size)``. Each tweak selects a different permutation.

        Uses cycle walking: the network permutes the smallest square domain that covers the range
        and is reapplied until the result falls within the range.
        """
        if not 0 <= value < size:
            raise ValueError("the value lies outside of its range")
        modulus = math.isqrt(size - 1) + 1

        def hash_round(round_idx: int, half: int) -> int:
            message = f"{tweak}:{size}:{round_idx}:{half}".encode()
            return int.from_bytes(hashlib.blake2b(message, key=self._key).digest())

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(ROUNDS):
                if inverse:
                    left, right = (
                        right - hash_round(ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = right, (left + hash_round(round_idx, right)) % modulus
            if (value := left * modulus + right) < size:
                return value

    def derange(self, value: int, size: int, tweak: str, inverse: bool = False) -> int:
        """Return the next value in ``permute`` order, leaving no fixed points if ``size > 1``."""
        position = self.permute(value, size, tweak) + (-1 if inverse else 1)
        return self.permute(position % size, size, tweak, inverse=True)

    def permute_fields(
        self,
        values: Sequence,
        domains: Sequence[Sequence],
        tweak: str,
        inverse: bool = False,
    ) -> list:
        """Derange ``values`` as one mixed-radix integer, keeping each within its own domain."""
        encoded = 0
        for value, domain in zip(values, domains, strict=True):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.derange(encoded, math.prod(map(len, domains)), tweak, inverse)
        fields = []
        for domain in reversed(domains):
            encoded, idx = divmod(encoded, len(domain))
            fields.append(domain[idx])
        return fields[::-1]
