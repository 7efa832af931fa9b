"""Token ids of byte-level BPE tokenizers, fast enough for whole corpora."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """The file's content, which tasks receive, so that executors need no copy of the file."""
    return Path(path).read_bytes()


#: How such tokenizers split a text into words before merging bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """The byte each character of a vocabulary entry stands for: printable ones themselves, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _fast_encoding(content: bytes):
    """The same tokenizer in the ``tiktoken`` library, which is several times faster, or None if it has no equal there."""
    import tiktoken

    file = json.loads(content)
    model, before = file["model"], file["pre_tokenizer"] or {}
    ranks = [model["vocab"].get("".join(pair if isinstance(pair, list) else pair.split(" ")))
             for pair in model.get("merges", [])]
    alike = (model["type"] == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True)
             and not before["add_prefix_space"] and not file["normalizer"] and None not in ranks
             and ranks == sorted(ranks))
    if not alike:
        return None
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    byte = _byte_of_char()
    return tiktoken.Encoding("own", pat_str=_WORDS, special_tokens=special, mergeable_ranks={
        bytes(byte[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special})


class ByteTokens:
    """Encodes texts as a tokenizer of the ``tokenizers`` library does without added special tokens.

    ``plain`` treats the strings of special tokens inside texts as ordinary
    text; otherwise they become those tokens, as is the library's default.
    """

    def __init__(self, content: bytes, plain: bool = False):
        self.content, self.plain = content, plain
        self.options = {"disallowed_special": ()} if plain else {"allowed_special": "all"}

    @cached_property
    def tokenizer(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.content.decode())
        tokenizer.encode_special_tokens = self.plain
        return tokenizer

    @cached_property
    def fast(self):
        return _fast_encoding(self.content)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Unsigned 32-bit ids of each text; none for a null text."""
        return [self._encode(text or "") for text in texts]

    def _encode(self, text: str) -> np.ndarray:
        if self.fast is not None:
            try:
                return self.fast.encode_to_numpy(text, **self.options).astype("<u4")
            except ValueError:  # it refuses runs of about a million blanks
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
