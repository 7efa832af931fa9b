"""Count the tokens of a byte-fallback BPE model of SentencePiece without its encoder.

A text is cut before each run of spaces, which no token crosses, and every
distinct piece of a block of texts is counted once. The pieces of a block are
one ragged NumPy array of symbols; in each round every piece merges its best
pair, all pieces at once, until no piece has a pair left. What counts then is
how many symbols survive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.byte_tokens import read_tokenizer
from corvid.llm.packing import char_blocks
from corvid.llm.words import schema_with

_SPACE = "▁"  # stands for a space in the model's tokens
_PIECES = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_NONE = np.iinfo(np.int64).max

#: Distinct pieces remembered by a task; beyond that it starts afresh.
REMEMBERED = 1_000_000


class MergeTable:
    """Which pairs of symbols merge, into what and how early, from a model file's content.

    A symbol is a token of the model or a single character. ``rank`` orders
    merges by the model's scores, best first.
    """

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        if any(_SPACE in token.lstrip(_SPACE) for token in scores):
            raise ValueError("tokens of this model go on after a space, so texts can't be cut there")
        order = {score: k for k, score in enumerate(sorted(set(scores.values()), reverse=True))}
        chars = sorted({c for token in scores for c in token})
        self.symbols = {token: k for k, token in enumerate(dict.fromkeys([*chars, *scores]))}
        pairs = {}
        # Ranks of merges whose result can be part of a merge with a better rank.
        self.early = np.zeros(len(order), bool)
        for token, score in scores.items():
            for cut in range(1, len(token)):
                parts = token[:cut], token[cut:]
                if parts[0] in self.symbols and parts[1] in self.symbols:
                    pairs[self.symbols[parts[0]] * len(self.symbols) + self.symbols[parts[1]]] = (
                        order[score], self.symbols[token])
                    for part in parts:
                        if len(part) > 1 and order[scores[part]] >= order[score]:
                            self.early[order[scores[part]]] = True
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.results = np.array([pairs[k] for k in self.keys.tolist()], np.int64).reshape(-1, 2).T
        self.by_point = np.full(0x110000, -1, np.int32)
        self.by_point[[ord(c) for c in chars]] = [self.symbols[c] for c in chars]
        # Characters that are no token by themselves are spelt in bytes.
        self.spelt = np.ones(len(self.symbols), np.int64)
        for c in chars:
            if c not in scores:
                self.spelt[self.symbols[c]] = len(c.encode())

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; the rank is ``_NONE`` where nothing merges."""
        keys = np.where((left < 0) | (right < 0), -1, left * len(self.symbols) + right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        there = self.keys[at] == keys
        return np.where(there, self.ranks[at], _NONE), self.results[at]

    def _together(self, symbols: np.ndarray, owner: np.ndarray, rank: np.ndarray, result: np.ndarray,
                  at: np.ndarray) -> np.ndarray:
        """Of the places ``at`` of best pairs, those that merging one by one from the left also merges first."""
        if not len(at):
            return at
        # Of touching pairs every second is merged.
        run = np.flatnonzero(np.r_[True, np.diff(at) > 1])
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
        stops = np.zeros(len(at), bool)
        check = np.flatnonzero(self.early[rank[at]])
        if len(check):
            # A merge that makes a better pair with a neighbour is the last one of its piece in this round.
            here, new = at[check], result[at[check]]
            before, after = np.maximum(here - 1, 0), np.minimum(here + 2, len(symbols) - 1)
            merged = (check > 0) & (at[check - 1] == here - 2)
            left = np.where(merged, result[at[check - 1]], symbols[before])
            better = (self.pair_ranks(left, new)[0] < rank[here]) & (owner[before] == owner[here]) & (here > 0)
            better |= ((self.pair_ranks(new, symbols[after])[0] < rank[here]) & (owner[after] == owner[here])
                       & (here + 2 < len(symbols)))
            stops[check] = better
        earlier = np.cumsum(stops) - stops
        piece = np.flatnonzero(np.r_[True, np.diff(owner[at]) != 0])
        return at[earlier == np.repeat(earlier[piece], np.diff(np.r_[piece, len(at)]))]

    def count(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each piece (none may be empty)."""
        points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        symbols = self.by_point[points].astype(np.int64)
        owner = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        # A character that no token has counts as its bytes in UTF-8.
        spelt = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64)
        total = np.bincount(owner, np.where(symbols < 0, spelt - 1, 0), len(pieces)).astype(np.int64)
        rank, result = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
        changed = np.arange(len(symbols))
        while len(symbols):
            # Pairs within a piece; the last symbol of a piece has none.
            changed = changed[changed + 1 < len(symbols)]
            rank[changed], result[changed] = self.pair_ranks(symbols[changed], symbols[changed + 1])
            ends = np.flatnonzero(np.r_[owner[1:] != owner[:-1], True])
            rank[ends] = _NONE
            first = np.r_[0, ends[:-1] + 1]
            sizes = ends + 1 - first
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            # Finished pieces leave with the symbols they have.
            keep = best != _NONE
            last = symbols[~keep]
            last = np.where(last < 0, 1, self.spelt[last])
            total += np.bincount(owner[~keep], last, len(pieces)).astype(np.int64)
            at = self._together(symbols, owner, rank, result, np.flatnonzero(keep & (rank == best)))
            symbols[at] = result[at]
            touched = np.zeros(len(symbols), bool)
            touched[at] = touched[np.maximum(at - 1, 0)] = True
            keep[at + 1] = False
            symbols, owner, rank, result = symbols[keep], owner[keep], rank[keep], result[keep]
            changed = np.flatnonzero(touched[keep])
        return total


class TokenCounter:
    """Counts tokens of texts as the model's own encoder splits them, without begin and end tokens."""

    def __init__(self, content: bytes):
        self.table = MergeTable(content)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        texts = [_SPACE + text.replace(" ", _SPACE) if text else "" for text in texts]
        pieces = [_PIECES.findall(text) for text in texts]
        new = list(set().union(*pieces) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(set().union(*pieces))
        if new:
            self.known.update(zip(new, self.table.count(new).tolist()))
        get = self.known.__getitem__
        return [sum(map(get, own)) for own in pieces]


def count_tokens(docs: DataFrame, text: str, model: str) -> DataFrame:
    """Add ``n_tokens``, the tokens of the whole text by the model file ``model``.

    A null or empty text has none. Strings such as ``</s>`` in a text are
    ordinary text. A column ``n_tokens`` that is there already is replaced.
    """
    content = read_tokenizer(model)
    docs = docs.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(content)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            counts = [n for a, b in char_blocks(texts) for n in counter.count(texts[a:b].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())],
                                             names=[*batch.schema.names[:-1], "n_tokens"])

    kept = docs.withColumn("_text", F.col(text).cast("string"))
    return kept.mapInArrow(count, schema_with(docs, "n_tokens bigint"))
