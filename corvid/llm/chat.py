"""Format conversations as token ids for training a chat model, and read them back.

A turn is assembled from ids: a reserved one that opens it, its role, a
reserved one, its text, and a reserved one that closes it. The reserved ids lie
beyond the tokenizer's vocabulary, so no text encodes to them. In the ids'
printed form they are control strings; where a role or text has such a string
itself, a backslash is put into it, which reading back removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.byte_tokens import ByteTokens, read_tokenizer

#: Printed forms of the reserved ids, in the ids' order. All control strings begin with ``<|``.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
_ROWS = 500


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str, tokenizer: str,
                 learned_role: str = "assistant") -> DataFrame:
    """One row per turn: ``conversation, position, first_token, ids, loss_start, loss_end``.

    A conversation's sequence is the ``ids`` of its rows by ``position``;
    ``first_token`` is where a row's ids begin in it. The ids from
    ``loss_start`` to before ``loss_end`` are the text of a turn of
    ``learned_role``, from which a model learns; for others both are equal.

    Turns are ordered by ``turn``, equal ones by role and text. A null role or
    text is empty; rows without a conversation id are one conversation.
    """
    content = read_tokenizer(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(content, plain=True)
        first = tokens.tokenizer.get_vocab_size()
        controls = np.arange(first, first + len(CONTROLS), dtype="<u4")
        for batch in batches:
            for a in range(0, batch.num_rows, _ROWS):
                part = batch.slice(a, _ROWS)
                roles, texts = (part.column(k).to_pylist() for k in (2, 3))
                encoded = tokens.encode([escape(x or "") for x in roles + texts])
                rows, bounds = [], []
                for name, own_role, own_text in zip(roles, encoded[:len(roles)], encoded[len(roles):]):
                    segments = [controls[:1], own_role, controls[1:2], own_text, controls[2:]]
                    ends = np.cumsum([len(x) for x in segments])
                    rows.append(np.concatenate(segments).astype(np.int32))
                    bounds.append((ends[2], ends[3] if name == learned_role else ends[2]))
                starts, ends = np.array(bounds, np.int32).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([r or "" for r in roles], pa.string()),
                     pa.array([t or "" for t in texts], pa.string()),
                     pa.array(rows, pa.list_(pa.int32())), pa.array(starts), pa.array(ends)],
                    names=["conversation", "turn", "role", "text", "ids", "loss_start", "loss_end"])

    kinds = [turns.schema[c].dataType.simpleString() for c in (conversation, turn)]
    encoded = turns.select(conversation, turn, F.col(role).cast("string"), F.col(text).cast("string")).mapInArrow(
        encode, f"conversation {kinds[0]}, turn {kinds[1]}, role string, text string, ids array<int>, "
                "loss_start int, loss_end int")
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    before = F.sum(F.size("ids").cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return encoded.select("conversation", (F.row_number().over(order) - 1).alias("position"),
                          F.coalesce(before, F.lit(0)).alias("first_token"), "ids", "loss_start", "loss_end")


def read_turns(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read turns back: ``conversation, position, role, text, learned, n_chars``.

    ``learned`` is the text under the loss mask and ``n_chars`` the length of
    the turn's printed form.
    """
    content = read_tokenizer(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokens(content).tokenizer
        first = tokenizer.get_vocab_size()
        for batch in batches:
            rows = []
            ids = [x.values.to_numpy() for x in batch.column(2)]
            masks = zip(*(batch.column(k).to_pylist() for k in (3, 4)))
            for own, (start, end) in zip(ids, masks):
                turn, text, close = np.flatnonzero(own >= first).tolist()
                parts = tokenizer.decode_batch([own[turn + 1:text].tolist(), own[text + 1:close].tolist(),
                                                own[start:end].tolist()], skip_special_tokens=False)
                rows.append((*map(unescape, parts), sum(map(len, (*CONTROLS, *parts[:2])))))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.string()] * 3, pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns],
                                                 names=["conversation", "position", "role", "text", "learned", "n_chars"])

    kind = formatted.schema["conversation"].dataType.simpleString()
    return formatted.select("conversation", "position", "ids", "loss_start", "loss_end").mapInArrow(
        decode, f"conversation {kind}, position int, role string, text string, learned string, n_chars bigint")


def summarize_turns(turns: DataFrame) -> DataFrame:
    """Per conversation of ``read_turns``: counts and checksums of its turns and of what is learned from.

    A conversation's turns pass one by one in order, so a very long one takes
    no more memory than another.
    """
    fields = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def finished() -> pa.RecordBatch:
            n, turns, chars, learned, printed = state
            row = dict(zip(fields, (current, n, turns.hexdigest(), chars, learned.hexdigest(), printed)))
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema(list(zip(fields, (
                batch.schema[0].type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))))
            done = []
            for name, role, text, learned, n_chars in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3, 4, 5))):
                if state is None or name != current:
                    if state is not None:
                        done.append(finished())
                    current, state = name, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += n_chars
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if state is not None:
            yield finished()

    kind = turns.schema["conversation"].dataType.simpleString()
    return turns.repartition("conversation").sortWithinPartitions("conversation", "position").mapInArrow(
        summarize, f"conversation {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                   "loss_sha256 string, formatted_chars bigint")
