"""Words of many texts as arrays: where they lie, what they hash to, and hashes of windows.

The functions work on whole batches with numpy, on UTF-8 bytes. Texts are cut
into chunks of about a megabyte so that the arrays stay small; a longer text is
a chunk of its own and is never cut.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Ship the kernels to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())
_SPACE = 32

# Constants of the XXH64 hash.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


@dataclass
class Words:
    """Words of ``n_texts`` texts: ``buffer[start:end]`` each, with the number of their text.

    Neighbouring words of a text are one space apart, so a window of words is one slice.
    """

    buffer: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.n_texts)


def byte_table(separators: bytes, lower: bool) -> bytes:
    """A translation of bytes that blanks separators and, if asked, lowers A-Z."""
    table = bytearray(range(256))
    if lower:
        table[65:91] = range(97, 123)
    for c in separators:
        table[c] = _SPACE
    return bytes(table)


def chunks(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8, about ``CHUNK_BYTES`` at a time; a missing text is empty."""
    part, size = [], 0
    for text in texts:
        raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if part and size + len(raw) > CHUNK_BYTES:
            yield part
            part, size = [], 0
        part.append(raw)
        size += len(raw)
    if part:
        yield part


def split(raw: list[bytes], table: bytes) -> Words:
    """The words of the texts, after the translation ``table`` (see ``byte_table``)."""
    buffer = np.frombuffer(b" " + b" ".join(raw).translate(table) + b" ", np.uint8)
    blank = buffer == _SPACE
    first = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    text_end = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)
    text = np.searchsorted(text_end, first, side="right") if len(raw) > 1 else np.zeros(len(first), np.int64)
    # Runs of separators become one space.
    keep = np.ones(len(buffer), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    if not keep.all():
        buffer, blank = buffer[keep], blank[keep]
        first = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    last = np.append(first[1:] - 1, len(buffer) - 1) if len(first) else first
    return Words(buffer, first, last, text, len(raw))


def _rotate(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _round(acc, lane: np.ndarray) -> np.ndarray:
    return _rotate(acc + lane * _P2, 31) * _P1


def xxh64(buffer: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of every slice ``buffer[start:end]``, as unsigned 64-bit numbers."""
    padded = np.concatenate([buffer, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(buffer) + 1, "<u8", padded, strides=(1,))
    four = np.ndarray(len(buffer) + 1, "<u4", padded, strides=(1,))
    size = end - start
    at = start.copy()
    s = np.uint64(seed)
    with np.errstate(over="ignore"):
        h = np.full(len(start), s + _P5, np.uint64)
        wide = np.flatnonzero(size >= 32)
        if len(wide):
            lanes = [np.full(len(wide), v, np.uint64) for v in (s + _P1 + _P2, s + _P2, s, s - _P1)]
            stripes = size[wide] // 32
            open_, k = np.arange(len(wide)), 0
            while len(open_):
                base = start[wide[open_]] + 32 * k
                for j in range(4):
                    lanes[j][open_] = _round(lanes[j][open_], eight[base + 8 * j])
                k += 1
                open_ = open_[stripes[open_] > k]
            acc = _rotate(lanes[0], 1) + _rotate(lanes[1], 7) + _rotate(lanes[2], 12) + _rotate(lanes[3], 18)
            for lane in lanes:
                acc = (acc ^ _round(np.uint64(0), lane)) * _P1 + _P4
            h[wide] = acc
            at[wide] += 32 * stripes
        h += size.astype(np.uint64)
        left = end - at
        for _ in range(3):
            some = np.flatnonzero(left >= 8)
            if not len(some):
                break
            h[some] = _rotate(h[some] ^ _round(np.uint64(0), eight[at[some]]), 27) * _P1 + _P4
            at[some] += 8
            left[some] -= 8
        some = np.flatnonzero(left >= 4)
        h[some] = _rotate(h[some] ^ (four[at[some]].astype(np.uint64) * _P1), 23) * _P2 + _P3
        at[some] += 4
        left[some] -= 4
        for k in range(3):
            some = np.flatnonzero(left > k)
            h[some] = _rotate(h[some] ^ (padded[at[some] + k].astype(np.uint64) * _P5), 11) * _P1
        return mix(h)


def mix(h: np.ndarray) -> np.ndarray:
    """The closing scramble of XXH64, which spreads every bit over the whole number."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        return h ^ (h >> np.uint64(32))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive entries, built from halves of doubling size."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        total, done, power, size = None, 0, hashes, 1
        while size <= length:
            if length & size:
                part = power[done:done + n]
                total = part.copy() if total is None else mix(total * _P1 + part)
                done += size
            if 2 * size <= length:
                power = mix(power[:len(power) - size] * _P4 + power[size:])
            size *= 2
        return total
