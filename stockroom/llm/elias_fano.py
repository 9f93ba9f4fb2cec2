"""Sorted whole numbers in little more than two bits each above the information they hold."""

from __future__ import annotations

import json

import numpy as np

U = np.uint64

#: Place of the k-th 0 bit in each byte, counted from the lowest bit.
ZERO_PLACES = np.zeros((256, 8), np.int64)
for _byte in range(256):
    _places = [i for i in range(8) if not _byte >> i & 1]
    ZERO_PLACES[_byte, :len(_places)] = _places


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of an Elias-Fano sequence of sorted numbers.

    Each number's low bits are packed side by side.  The high bits are bucket numbers, kept
    as one bit string: a 1 for each number and a 0 at the end of each bucket.
    """
    values = values.astype(U)
    n = len(values)
    low = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
    high = values >> U(low)
    ones = high.astype(np.int64) + np.arange(n)
    bits = np.zeros((int(ones[-1]) if n else 0) // 64 * 64 + 128, np.uint8)
    bits[ones] = 1
    words = np.packbits(bits, bitorder="little").view(U)
    zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))))
    packed = np.zeros(n * low // 64 + 2, U)
    place, shift = np.divmod(np.arange(n) * low, 64)
    parts = values & ((U(1) << U(low)) - U(1))
    np.bitwise_or.at(packed, place, parts << shift.astype(U))
    over = shift + low > 64
    np.bitwise_or.at(packed, place[over] + 1, parts[over] >> (64 - shift[over]).astype(U))
    return {"size": np.array([n, low]), "words": words, "zeros": zeros, "packed": packed}


class Sequence:
    """Searches in the arrays that ``encode`` makes, which may be mapped from a file."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.n, self.low = map(int, arrays["size"])
        self.words, self.zeros, self.packed = arrays["words"], arrays["zeros"], arrays["packed"]
        self.ones = np.arange(len(self.zeros)) * 64 - self.zeros

    def _place(self, nth: np.ndarray, bit: int) -> np.ndarray:
        """Where the nth 0 or 1 bit stands in the bit string of the high bits, both counted from 0."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, nth, "right") - 1
        bits, rank = self.words[np.maximum(word, 0)], nth - before[np.maximum(word, 0)]
        if bit:
            bits = ~bits
        place = word * 64
        for width in (32, 16, 8):
            here = width - np.bitwise_count(bits & U((1 << width) - 1)).astype(np.int64)
            beyond = rank >= here
            rank -= beyond * here
            place += beyond * width
            bits = bits >> (beyond * width).astype(U)
        return place + ZERO_PLACES[(bits & U(255)).astype(np.int64), np.maximum(rank, 0)]

    def _bucket_start(self, bucket: np.ndarray) -> np.ndarray:
        """How many numbers lie in the buckets before each given one: the place of a 0 bit less the 0 bits before it."""
        return np.where(bucket > 0, self._place(bucket - 1, 0) - (bucket - 1), 0)

    def value_at(self, i: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        high = (self._place(i, 1) - i).astype(U)
        return high << U(self.low) | self._low_bits(i)

    def find_between(self, values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each value stands between the places ``first`` and ``end`` (exclusive), -1 if it isn't there."""
        out = np.full(len(values), -1)
        inside = np.flatnonzero(first < end)
        values, at, high = values[inside].astype(U), first[inside].copy(), end[inside] - 1
        todo = np.arange(len(inside))
        while len(todo := todo[at[todo] < high[todo]]):
            middle = (at[todo] + high[todo]) >> 1
            less = self.value_at(middle) < values[todo]
            at[todo[less]] = middle[less] + 1
            high[todo[~less]] = middle[~less]
        same = self.value_at(at) == values
        out[inside[same]] = at[same]
        return out

    def _low_bits(self, i: np.ndarray) -> np.ndarray:
        place, shift = np.divmod(i * self.low, 64)
        shift = shift.astype(U)
        upper = np.where(shift > 0, self.packed[place + 1] << (U(64) - np.maximum(shift, U(1))), U(0))
        return (self.packed[place] >> shift | upper) & ((U(1) << U(self.low)) - U(1))

    def find(self, values: np.ndarray) -> np.ndarray:
        """Where each value stands in the sequence, -1 for those that it lacks."""
        out = np.full(len(values), -1)
        if not self.n or not len(values):
            return out
        values = values.astype(U)
        bucket = np.minimum(values >> U(self.low), U(self.zeros[-1] - 2)).astype(np.int64)
        inside = np.flatnonzero(bucket == (values >> U(self.low)).astype(np.int64))
        bucket, wanted = bucket[inside], values[inside] & ((U(1) << U(self.low)) - U(1))
        # Successors within the bucket.  Most hold one or two numbers, those of a frequent context thousands.
        at, end = self._bucket_start(bucket), self._bucket_start(bucket + 1)
        filled = at < end
        inside, wanted, at, high = inside[filled], wanted[filled], at[filled], end[filled] - 1
        todo = np.arange(len(inside))
        while len(todo := todo[at[todo] < high[todo]]):
            middle = (at[todo] + high[todo]) >> 1
            less = self._low_bits(middle) < wanted[todo]
            at[todo[less]] = middle[less] + 1
            high[todo[~less]] = middle[~less]
        same = self._low_bits(at) == wanted
        out[inside[same]] = at[same]
        return out


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays into one file that ``map_arrays`` can map into memory."""
    head, at = {}, 0
    for name, array in arrays.items():
        head[name] = (array.dtype.str, len(array), at)
        at += -(-array.nbytes // 64) * 64
    text = json.dumps(head).encode()
    with open(path, "wb") as file:
        file.write(len(text).to_bytes(8, "little") + text.ljust(-(-len(text) // 64) * 64 + 56))
        for array in arrays.values():
            file.write(array.tobytes().ljust(-(-array.nbytes // 64) * 64, b"\0"))


def map_arrays(path: str) -> dict[str, np.ndarray]:
    data = np.memmap(path, np.uint8, "r")
    length = int.from_bytes(data[:8].tobytes(), "little")
    start = 64 + -(-length // 64) * 64
    head = json.loads(data[8:8 + length].tobytes())
    return {name: data[start + at:start + at + n * np.dtype(kind).itemsize].view(kind) for name, (kind, n, at) in head.items()}
