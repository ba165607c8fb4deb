"""Keyed permutations of a range of integers (Black and Rogaway, "Ciphers with Arbitrary Finite Domains")."""

import hashlib
import math
from collections.abc import Callable, Sequence

_ROUNDS = 10


class FeistelPermutation:
    """A keyed pseudorandom ordering of ``range(size)``, implemented as a Feistel network with cycle walking.

    Advancing one step in this ordering is a permutation with no fixed points, unless ``size`` is 1.
    Different ``tweak`` values give independent orderings under the same key.
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        self._keyed = hashlib.blake2b(
            f"{tweak}/{size}/".encode(), key=hashlib.sha256(key).digest()
        )

    def move(self, number: int, steps: int) -> int:
        """Return the value ``steps`` positions after ``number`` in the ordering. Use ``-steps`` to invert."""
        position = self._walk(number, self._encipher)
        return self._walk((position + steps) % self._size, self._decipher)

    def _walk(self, number: int, cipher: Callable[[int], int]) -> int:
        # Cycle walking: the cipher's domain is rounded up to a perfect square, so reapply it until the result is in range.
        number = cipher(number)
        while number >= self._size:
            number = cipher(number)
        return number

    def _encipher(self, number: int) -> int:
        left, right = divmod(number, self._side)
        for round_no in range(_ROUNDS):
            left, right = right, (left + self._noise(round_no, right)) % self._side
        return left * self._side + right

    def _decipher(self, number: int) -> int:
        left, right = divmod(number, self._side)
        for round_no in reversed(range(_ROUNDS)):
            left, right = (right - self._noise(round_no, left)) % self._side, left
        return left * self._side + right

    def _noise(self, round_no: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(b"%d/%d" % (round_no, half))
        return int.from_bytes(hasher.digest())


def permute_fields(
    key: bytes, tweak: str, values: Sequence, choices: Sequence[Sequence], steps: int
) -> list:
    """Map ``values`` to a tuple in the Cartesian product of ``choices``, permuting all fields jointly."""
    rank = 0
    for value, options in zip(values, choices, strict=True):
        rank = rank * len(options) + options.index(value)
    rank = FeistelPermutation(key, tweak, math.prod(map(len, choices))).move(
        rank, steps
    )
    fields = []
    for options in reversed(choices):
        rank, index = divmod(rank, len(options))
        fields.append(options[index])
    return fields[::-1]
