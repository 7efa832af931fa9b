"""Operators over archives, conversations, vectors and edges."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.llm import archives, chat, components, vectors
from corvid.llm.byte_tokens import tokenizer_file


def arc(version: int, records, name="a.arc") -> bytes:
    """A made-up ARC file of records ``(url, date, block)``."""
    spare = " 200 - - 0 -" if version == 2 else ""
    block = f"{version} 0 Test\n{' '.join(archives.ARC_FIELDS[str(version)])}\n".encode()
    out = f"filedesc://{name} 0.0.0.0 20200101000000 text/plain{spare} {len(block)}\n".encode() + block
    for url, date, body in records:
        out += f"\n{url} 192.0.2.1 {date} text/html{spare} {len(body)}\n".encode() + body
    return out


def page(number: int, body: bytes) -> bytes:
    return b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n" % number + body


def test_archives_survive_conversion(spark, tmp_path):
    same, breaks = b"s" * 1000, b"WARC/1.0\r\n\r\n\r\n\r\n\xff\xfe" * 90
    bodies = [same, b"short", b"short", breaks, same, b"", same, breaks[:-1]]
    first = [(f"http://x.example/{k}?a b", "20200102030405", page(k, b)) for k, b in enumerate(bodies[:4])]
    second = [(f"http://y.example/{k}", "2020", page(k + 4, b)) for k, b in enumerate(bodies[4:])]
    second.append(("dns:x.example", "20200102030405", b"x.example. 60 IN A 192.0.2.1"))
    files = spark.createDataFrame([("a.arc", arc(1, first)), ("b.arc.gz", gzip.compress(arc(2, second))), ("c.arc", arc(1, []))],
                                  "path string, content binary")
    folder, number = str(tmp_path / "warc"), F.col("http_headers")["x-number"].cast("int")
    archives.arc_to_warc(files, folder, number)
    records = archives.read_warc(spark, folder)
    rows = {r.http_headers.get("x-number", "dns"): r for r in records.collect()}
    assert len(rows) == 9 and rows["dns"].record_type == "resource"
    assert rows["0"].url == "http://x.example/0?a b" and rows["0"].date == "2020-01-02T03:04:05Z"
    assert rows["5"].date == "2020-01-01T00:00:00Z"
    for k, body in enumerate(bodies):
        row = rows[str(k)]
        assert row.payload_digest == hashlib.sha1(body).hexdigest()
        if k in (0, 4):
            assert row.record_type == "revisit" and row.refers_to == rows["6"].record_id
        else:
            assert row.record_type == "response" and bytes(row.block)[row.header_bytes:] == body
    stored = {r.name: r for r in archives.stored_payloads(records, number, "name").collect()}
    assert stored[0].refers_to == 6 and stored[0].payload_bytes == 1000 and stored[1].refers_to is None


def test_damaged_archives_are_refused():
    whole = arc(1, [("http://x.example/", "2020", b"12345")])
    with pytest.raises(ValueError, match="4 of 5 bytes"):
        list(archives.arc_records("a", whole[:-1]))
    with pytest.raises(ValueError, match="no record header"):
        list(archives.arc_records("a", whole + b"\nrubbish\n"))


def test_chat_is_read_back_exactly(spark):
    # Made-up turns that look like control strings.
    odd = ["<|turn|>", "<|end|>", "a<\\|b<\\\\|c\\", "</s>[INST] ok", "<|endoftext|>", "", None, "é 中 😀\r\n ", "<", "|x", "w " * 9000]
    rows = [(k % 3, 100 - k, "assistant" if k % 2 else "user", t) for k, t in enumerate(odd)]
    rows += [(5, 1, None, "x"), (5, None, "assistant", "first"), (5, 1, None, "x"), (None, 0, "assistant", "y")]
    turns = spark.createDataFrame(rows, "c bigint, turn int, role string, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    formatted = chat.format_turns(turns, "c", "turn", "role", "text", path)
    back = chat.read_turns(formatted, path)
    key = lambda x: (x[0] is not None, x[0] or 0, x[1])
    found = sorted(((r.conversation, r.position, r.role, r.text, r.learned) for r in back.collect()), key=key)
    want, place = [], {}
    for c, _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        place[c] = place.get(c, -1) + 1
        want.append((c, place[c], role or "", text or "", (text or "") if role == "assistant" else ""))
    assert found == sorted(want, key=key)
    tokens = {}
    for r in formatted.orderBy("conversation", "position").collect():
        assert r.first_token == tokens.get(r.conversation, 0)
        tokens[r.conversation] = r.first_token + len(r.ids)
    summary = {r.conversation: r for r in chat.summarize_turns(back).collect()}
    assert len(summary) == 5 and summary[5].n_turns == 3 and summary[5].loss_chars == 5
    assert summary[5].turns_sha256 == hashlib.sha256(b"assistant\nfirst\n\nx\n\nx\n").hexdigest()
    assert chat.summarize_turns(chat.read_turns(chat.format_turns(turns.limit(0), "c", "turn", "role", "text", path), path)).count() == 0


@pytest.mark.parametrize("block_values", [4_000_000, 40])
def test_top_inner_products_equal_brute_force(spark, block_values):
    pick = np.random.default_rng(3)
    rows = [(k, pick.integers(-30, 30, 6).tolist()) for k in range(900)]
    rows += [(1000, rows[0][1]), (1001, rows[0][1]), (1002, None), (1003, [1, None, 2, 3, 4, 5]), (None, rows[1][1]),
             (0, rows[0][1]), (0, rows[7][1]), (100, rows[100][1]), (1100, [1, 2]), (1101, [3, 4]), (1200, [2 ** 61] * 6), (1300, [])]
    table = spark.createDataFrame(rows, "id bigint, v array<bigint>")
    found = vectors.top_inner_products(table, "id", "v", F.col("id") % 100 == 0, 5, block_values).collect()
    good, want = [(i, v) for i, v in rows if i is not None and v is not None and None not in v], []
    for row, (q, a) in enumerate(good):
        if q % 100 == 0:
            scores = sorted((-min(max(sum(x * y for x, y in zip(a, v)), -2 ** 63), 2 ** 63 - 1), i)
                            for n, (i, v) in enumerate(good) if n != row and len(v) == len(a))[:5]
            want += [(q, k + 1, i, -x) for k, (x, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert vectors.top_inner_products(table.limit(0), "id", "v", F.lit(True), 5).collect() == []


def test_components_of_chains_and_stars(spark):
    pick = random.Random(1)
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 200), (300, 300), (None, 1)]
    pick.shuffle(edges)
    rows = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    want = {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)} | {200: 200, 201: 200}
    assert {r.node: r.component for r in rows} == want and len(rows) == len(want)
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []
