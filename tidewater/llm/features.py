"""Hashed words, word pairs and word beginnings of texts as numpy arrays, for the linear text classifiers."""

from __future__ import annotations

import numpy as np

BITS = 20
#: Bytes of text hashed at once; longer texts are cut at the next white space.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xC2B2AE3D27D4EB4F)
#: Class of each UTF-8 byte: 0 space and control, 1 letter (and every non-ASCII byte), 2 digit, 3 symbol.
KIND = np.full(256, 3, np.uint8)
KIND[:33] = 0
KIND[48:58] = 2
KIND[65:91] = KIND[97:123] = KIND[128:] = 1

_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least ``size`` of each."""
    if len(_powers.get("up", ())) < size:
        size = max(1 << 16, 1 << (size - 1).bit_length())
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def token_hashes(data: bytes, beginnings: tuple[int, ...] = ()) -> list[np.ndarray]:
    """A 64-bit hash of every token, a run of letters, of digits or of symbols, and
    then for each of ``beginnings`` the hashes of so many leading bytes of every token.

    The hash of a token is its polynomial in BASE, read off prefix sums over the whole
    text, so the work per token is a few array operations and no Python call.
    """
    raw = np.frombuffer(data, np.uint8)
    kind = KIND[raw]
    cut = np.flatnonzero(np.diff(kind, prepend=np.uint8(0), append=np.uint8(0)))
    starts, ends = cut[:-1], cut[1:]
    inside = kind[starts] != 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[inside], ends[inside]
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], out=sums[1:])
    found = []
    for stop in (ends, *(np.minimum(ends, starts + size) for size in beginnings)):
        hashes = (sums[stop] - sums[starts]) * down[starts]
        found.append((hashes ^ (hashes >> np.uint64(29))) * MIX)
    return found


def text_buckets(text: str | None, beginnings: tuple[int, ...] = ()) -> np.ndarray:
    """The distinct buckets, out of 2**BITS, that a whole text falls into.

    They stand for its words and word pairs or, with ``beginnings``, for its words and
    the first so many bytes of each word. Lower-cases first. A null or empty text has
    no buckets.
    """
    data = (text or "").lower().encode("utf-8", "surrogatepass")
    parts, at = [], 0
    while at < len(data):
        end = at + PIECE
        while end < len(data) and data[end] > 32 and end < at + 2 * PIECE:
            end += 1
        parts.append(token_hashes(data[at:end], beginnings))
        at = end
    if not parts:
        return np.zeros(0, np.int32)
    kinds = [np.concatenate(kind) for kind in zip(*parts)]
    if not beginnings:
        kinds.append((kinds[0][:-1] * np.uint64(3) + kinds[0][1:]) * MIX)
    found = (np.concatenate(kinds) >> np.uint64(64 - BITS)).astype(np.int32)
    return np.unique(found)
