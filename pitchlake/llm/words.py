"""Words and their hashes for a whole block of texts at once, as numpy arrays over the UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

SPACE, WORD, SIGN = 0, 1, 2
#: The kind of each byte: ASCII white space, letters and digits (with everything beyond ASCII), other signs.
KINDS = np.full(256, SIGN, np.uint8)
KINDS[[*range(9, 14), 32]] = SPACE
KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = WORD


@dataclass
class Block:
    """Neighbouring texts of a column: their bytes, and where each text begins (with the end of the last)."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1


def blocks(texts: pa.Array) -> Iterator[Block]:
    """The column in blocks of about 256 kB; a longer text makes a block of its own. NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        yield Block(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def utf8(texts: pa.Array) -> Iterator[bytes | None]:
    """The column's texts one by one, as bytes, without a second copy of the whole column."""
    texts = texts.cast(pa.binary())
    for start in range(0, len(texts), 256):
        yield from texts.slice(start, 256).to_pylist()


def runs(block: Block, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of bytes of one kind other than SPACE, within one text."""
    if not len(kind):
        return (np.zeros(0, np.int64),) * 3
    new = np.empty(len(kind), bool)
    new[0] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    inner = block.bounds[:-1]
    new[inner[inner < len(kind)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(kind))
    solid = kind[starts] != SPACE
    starts, ends = starts[solid], ends[solid]
    return starts, ends, np.searchsorted(block.bounds, starts, "right") - 1


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def hashes(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal ranges get equal hashes wherever they stand."""
    size = 1 << max(BLOCK_BYTES.bit_length(), len(block.data).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum((block.data.astype(np.uint64) + np.uint64(1)) * up[: len(block.data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def windows(hashed: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` neighbouring words of one text, and the position of each window's first word."""
    n = len(hashed) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashed[k : k + n]
    first = np.flatnonzero(text[:n] == text[size - 1 :])
    return mixed(total[first]), first
