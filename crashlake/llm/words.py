"""Words of a column of texts, found and hashed a block at a time.

Separators are ASCII, so words can be cut from the UTF-8 bytes of an Arrow
column without making a Python string of any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in blocks of about this many bytes (a longer text is a
#: block of its own), which bounds the memory of a task.
BLOCK_BYTES = 1 << 19

#: Bytes inside words: all but white space; digits, small letters and all
#: non-ASCII characters; all but line feeds.
SPACED = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
ALNUM = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
LINES = np.array([b != 10 for b in range(256)])

#: Small letters for A-Z; other bytes stay.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(step: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2**64."""
    size = max(BLOCK_BYTES, 1 << (n - 1).bit_length()) + 1 if n else 1
    return _powers(int(step), size)[:n]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a block of texts, and where each text begins and the last
    ends.  A null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at - at[0]


class Words:
    """The words of a block of texts, in order.

    ``start`` and ``stop`` are byte positions in ``data``; ``first[i]`` is the
    number of words before text ``i`` and has one more entry than texts.
    ``inside`` tells which byte values belong to words; ``inside_bytes`` does
    so for each byte of the block where the value alone can't tell, and
    ``cuts`` marks bytes that begin a new word inside one.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray, lower: bool = False, inside_bytes: np.ndarray | None = None,
                 cuts: np.ndarray | None = None):
        data, at = text_buffers(texts)
        self.data = LOWER[data] if lower else data
        word = inside[self.data] if inside_bytes is None else inside_bytes
        fresh = np.zeros(len(word) + 1, bool) if cuts is None else np.append(cuts, False)
        fresh[at] = True  # no word goes on from one text to the next
        begin, end = word.copy(), word.copy()
        begin[1:] &= ~word[:-1] | fresh[1:-1]
        end[:-1] &= ~word[1:] | fresh[1:-1]
        self.start, self.stop = np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.start, at)
        self.first[-1] = len(self.start)

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def row(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[self.data] * powers(_STEP, n), out=sums[1:])
        back = powers(np.uint64(pow(int(_STEP), -1, 2**64)), n + 1)
        return mixed((sums[self.stop] - sums[self.start]) * back[self.start] + (self.stop - self.start).astype(np.uint64))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``n`` words within one text, and a
        64-bit hash of each run."""
        if len(self) < n:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        h, size = self.hashes, len(self) - n + 1
        out = h[:size].copy()
        for k in range(1, n):
            out *= _STEP
            out += h[k : k + size]
        at = np.flatnonzero(self.row[:size] == self.row[n - 1 :])
        return at, mixed(out[at])

    def strings(self, which: np.ndarray) -> list[bytes]:
        """The bytes of some words."""
        whole = self.data.tobytes()
        return [whole[a:b] for a, b in zip(self.start[which].tolist(), self.stop[which].tolist())]

    def joined(self, keep: np.ndarray) -> list[str]:
        """Each text as its chosen words, joined by one space."""
        left = np.append(0, np.cumsum(keep))[self.first]
        size = (self.stop - self.start + 1)[keep]
        ends = np.append(0, np.cumsum(size))
        data = np.append(self.data, np.uint8(32))[np.arange(ends[-1]) + np.repeat(self.start[keep] - ends[:-1], size)]
        data[ends[1:] - 1] = 32
        whole = data.tobytes()
        return [whole[a : max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(ends[left[:-1]].tolist(), ends[left[1:]].tolist())]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text.

    After the last one, free memory goes back to the system: Python workers
    wait for their next task beside an executor that needs it.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            to = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, side="right"))
            to = max(to, at + 1)
            yield batch.slice(at, to - at)
            at = to
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
