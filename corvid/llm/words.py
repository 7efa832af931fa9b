"""Words of many documents at once, as NumPy arrays.

A column of texts arrives in a task as one Arrow buffer of UTF-8 bytes. The
functions here find the words of a block of documents and hash each of them
with a few array operations over the whole block, so no Python object is made
per word. Words are known by a 64-bit hash; two different words among a
billion share one with a chance of about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Documents are handled in blocks of about this many bytes; a longer one is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 1 << 64)


class WordRule(NamedTuple):
    """``kinds``: for each byte 0 for a separator, else the kind of token it belongs to;
    a token is a longest run of one kind. ``folded``: the byte that counts in its place."""

    kinds: np.ndarray
    folded: np.ndarray


def word_rule(separators: bytes, marks: bytes = b"", lower: bool = True) -> WordRule:
    """Words are runs of bytes outside ``separators``; runs of ``marks`` are tokens of their own."""
    kinds = np.ones(256, np.uint8)
    kinds[list(marks)] = 2
    kinds[list(separators)] = 0
    folded = np.arange(256, dtype=np.uint8)
    if lower:
        folded[65:91] += 32
    return WordRule(kinds, folded)


#: Words between white space; A-Z count as a-z.
SPACED = word_rule(b" \t\n\v\f\r")
#: Runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
ALPHANUMERIC = word_rule(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Words of a block of documents. Those of document ``d`` are ``bounds[d]:bounds[d + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    weighted: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks: first and last row, their bytes, each row's offset in these.

    A null text has no bytes.
    """
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _powers(base: int) -> np.ndarray:
    """The first ``BLOCK_BYTES`` powers of ``base`` modulo 2^64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(BLOCK_BYTES - 1, base, np.uint64)])


_POWERS, _INVERSE_POWERS = _powers(_BASE), _powers(_INVERSE)


def _weighted(folded: np.ndarray) -> np.ndarray:
    """Sums of all bytes before each place, weighted by powers of the base; one block of bytes at a time."""
    sums, scale = np.zeros(len(folded) + 1, np.uint64), 1
    for first in range(0, len(folded), BLOCK_BYTES):
        part = folded[first:first + BLOCK_BYTES].astype(np.uint64) + np.uint64(1)
        part *= _POWERS[:len(part)]
        part *= np.uint64(scale)
        np.cumsum(part, out=sums[first + 1:first + 1 + len(part)])
        sums[first + 1:first + 1 + len(part)] += sums[first]
        scale = scale * pow(_BASE, BLOCK_BYTES, 1 << 64) % (1 << 64)
    return sums


def _inverse_powers(places: np.ndarray) -> np.ndarray:
    block, rest = np.divmod(places, BLOCK_BYTES)
    if not block.any():
        return _INVERSE_POWERS[rest]
    step = pow(_INVERSE, BLOCK_BYTES, 1 << 64)
    scales = np.cumprod(np.r_[np.uint64(1), np.full(int(block.max()), step, np.uint64)])
    return _INVERSE_POWERS[rest] * scales[block]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans of the block ``words`` was made from."""
    return mix((words.weighted[ends] - words.weighted[starts]) * _inverse_powers(starts))


def find_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Words of the documents whose bytes lie in ``data`` between ``offsets``."""
    kinds = rule.kinds[data]
    new = np.ones(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=new[1:-1])
    new[offsets] = True
    edges = np.flatnonzero(new)
    filled = kinds[edges[:-1]] != 0
    starts, ends = edges[:-1][filled], edges[1:][filled]
    words = Words(np.empty(0, np.uint64), np.searchsorted(starts, offsets), starts, ends, _weighted(rule.folded[data]))
    return words._replace(hashes=span_hashes(words, starts, ends))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(0xC2B2AE3D27D4EB4F)
        out += hashes[k:k + n]
    return mix(out)


def schema_with(rows: DataFrame, added: str) -> T.StructType:
    """The columns of ``rows`` and those that ``added`` declares."""
    return T.StructType([*rows.schema.fields, *T.StructType.fromDDL(added).fields])
