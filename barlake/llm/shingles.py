"""Word shingles of whole texts as 64-bit hashes, and HyperMinHash sketches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. All words of a text are hashed in
one vectorised pass: with ``S[k]`` the prefix sums of ``T[byte] * P**i``
modulo 2**64, the word at bytes ``s..e`` has the value
``(S[e] - S[s]) * P**-s``, which does not depend on where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS_PER_SHINGLE = 5
BUCKET_BITS = 8
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
#: Texts are hashed in parts of this size, so that a very long one needs little memory.
CHUNK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES = mix((_LOWER.astype(np.uint64) + _U(1)) * _U(_BASE))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACE = mix(np.arange(1, WORDS_PER_SHINGLE + 1, dtype=np.uint64) * _U(_BASE)) | _U(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, dtype=np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * _U(pow(base, len(out), 1 << 64))])
    return out


class _PowerTables:
    """Powers of the base and its inverse, grown to the longest part of a text seen."""

    def __init__(self) -> None:
        self.up = self.down = _powers(_BASE, 1)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


_TABLES = _PowerTables()


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of a text given as its bytes."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def _chunks(data: np.ndarray) -> Iterator[np.ndarray]:
    """A text in parts of about ``CHUNK_BYTES``, cut at white space."""
    first = 0
    while first < len(data):
        end = first + CHUNK_BYTES
        while end < len(data) and not (space := _IS_SPACE[data[end : end + CHUNK_BYTES]]).any():
            end += CHUNK_BYTES
        if end < len(data):
            end += int(space.argmax())
        yield data[first:end]
        first = end


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash for every word of a text given as its bytes, in order."""
    return np.concatenate([np.zeros(0, dtype=np.uint64), *map(_chunk_hashes, _chunks(data))])


def _chunk_hashes(data: np.ndarray) -> np.ndarray:
    starts, ends = word_bounds(data)
    up, down = _TABLES.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | bytes | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles.

    One to four words give one shingle, the whole sequence; null and texts
    without words give none.
    """
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    words = word_hashes(np.frombuffer(raw, dtype=np.uint8))
    if not len(words):
        return words
    width = min(len(words), WORDS_PER_SHINGLE)
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total += words[k : k + n] * _PLACE[k]
    return np.unique(mix(total))


_DONORS = (mix(np.arange(64 * REGISTERS, dtype=np.uint64)) >> _U(64 - BUCKET_BITS)).astype(np.int64).reshape(64, REGISTERS)


def _fill_empty(registers: np.ndarray) -> None:
    """Give every empty bucket the register of a bucket chosen by hashing.

    Two sets still agree on a filled register with a chance equal to their
    Jaccard similarity, and short texts get as many registers as long ones.
    Buckets that found no donor in the table take the filled bucket whose hash
    with their own number is smallest, so no single one is copied to them all.
    """
    filled = registers != 0
    empty = np.flatnonzero(~filled)
    for donors in _DONORS:
        if not len(empty):
            return
        donor = donors[empty]
        usable = filled[donor]
        registers[empty[usable]] = registers[donor[usable]]
        empty = empty[~usable]
    if len(empty):
        donors = np.flatnonzero(filled)
        order = mix((empty[:, None] * REGISTERS + donors + len(_DONORS) * REGISTERS).astype(np.uint64))
        registers[empty] = registers[donors[order.argmin(axis=1)]]


def sketch(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set of hashes; all 0 for an empty set.

    The first bits of a hash name its bucket. Of the smallest remainder in a
    bucket, the register keeps the count of leading zeros (plus one) and the
    ten bits after the leading one.
    """
    registers = np.zeros(REGISTERS, dtype=np.uint16)
    if len(hashes):
        buckets = (hashes >> _U(64 - BUCKET_BITS)).astype(np.int64)
        first = np.flatnonzero(np.diff(buckets, prepend=-1))
        rest = (hashes[first] << _U(BUCKET_BITS)) | _U(1)
        top = rest >> _U(12)  # 52 bits, exact as a double
        bits = np.frexp(top.astype(np.float64))[1] + 12
        bits = np.where(top == 0, 1, bits)
        zeros = (64 - bits).astype(np.uint64)
        mantissa = (rest << zeros << _U(1)) >> _U(64 - MANTISSA_BITS)
        registers[buckets[first]] = ((zeros + _U(1)) << _U(MANTISSA_BITS)) | mantissa
        _fill_empty(registers)
    return registers
