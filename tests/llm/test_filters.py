"""Filters of URLs, how filters interact, and how sources differ, against brute-force versions."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corvid.llm import divergence, jobs, url_filters
from corvid.sources.tables import read_table

PARTS = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")


def judged(url, rules, default="allow"):
    """``host, path, rule, verdict`` of a URL, comparing it with each rule."""
    found = PARTS.match(url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
            if None not in (h, p, v) and "/" not in h and (p == "" or p[0] == "/")
            and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    *_, rule, verdict = max(fits, default=(0, 0, None, default))
    return host, path, rule.lower() if rule and rule[0].isupper() else rule, verdict


def test_urls_are_judged_by_the_longest_rule(spark):
    pick, labels = random.Random(5), ["com", "example", "a", "www", "b-c", "", "COM", "é"]
    folders = ["en", "e", "", "fr", "En", "x y", "中"]
    urls = [pick.choice(["http://", "HTTPS://", "x", "://", ""]) + ".".join(pick.choices(labels, k=pick.randint(1, 4)))
            + pick.choice(["", "/"]) + "/".join(pick.choices(folders, k=pick.randint(0, 4)))
            + pick.choice(["", "?a=/en/", "#/en/", "/"]) for _ in range(800)]
    urls += [None, "", "://", "http://" + "a." * 50_000 + "com/" + "en/" * 50_000, "http://com\n/en/", "http://com"] + urls[:50]
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("example.com", "/en/", "allow"), ("com", "/e", "block"),
             ("a.example.com", "/en", "allow"), ("COM", "/en/fr/", "block"), ("b-c", "", "block"), ("é", "/中", "block"), ("", "", "block"),
             ("a/", "b", "block"), ("com", "en", "block"), (None, "/", "block"), ("com", None, "block"), ("www", "/x y/", "allow")]
    table = spark.createDataFrame([(k, u, "old", k) for k, u in enumerate(urls)], "id int, url string, rule string, labels int")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(table, "url", listed).collect()}
    assert found == {k: judged(u, rules) for k, u in enumerate(urls)}
    assert {r.verdict for r in url_filters.judge_urls(table, "url", listed.limit(0), "block").collect()} == {"block"}
    assert url_filters.judge_urls(table.limit(0), "url", listed).columns == ["id", "url", "labels", "host", "path", "rule", "verdict"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_are_judged(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    rows = jobs.judge_pages(spark, folder).collect()
    pages = read_table(spark, folder, "pages").select("page_id", "url").collect()
    assert Counter(map(tuple, rows)) == Counter((p.page_id, *judged(p.url, jobs.PAGE_RULES)) for p in pages)


def source_audit(rows, least=3, top=200):
    """The rows that ``audit_sources`` returns for ``(text, lang, source)`` rows."""
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = re.findall("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang].add(source)
        counts[lang, source].update(found)
        held[lang].update(set(found))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        own = {s: counts[lang, s] for s in sources} | {None: sum((counts[lang, s] for s in sources), Counter())}
        p = {}
        for s, n in own.items():
            total = sum(n[t] for t in kept)
            p[s] = {t: 1 + 10 ** 9 * (n[t] + 1) // (total + len(kept)) for t in kept}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - p[None][t]) ** 2 // p[None][t]), t.encode()) for t in kept
                     if own[s][t] and p[s][t] > p[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                out += [(lang, s, part, o.decode(), -v, k + 1) for k, (v, o) in enumerate(sorted(found)[:most])]
    return Counter(out)


@pytest.mark.parametrize("chunk, slice_sources", [(1 << 20, 256), (3, 2)])
def test_source_audit_equals_brute_force(spark, monkeypatch, chunk, slice_sources):
    monkeypatch.setattr(divergence, "CHUNK_BYTES", chunk)
    assert divergence.count_document("Ab1cÉ é\u3000x_AB\0ab".encode()) == Counter(
        {b"ab": 3, b"c\xc3\x89": 1, "é\u3000x".encode(): 1})
    pick, words = random.Random(2), ["a", "B", "b", "é", "É", "the", "The-end", "x1y", "中 ", "\0", "zz" * 40]
    rows = [(" ".join(pick.choices(words, k=pick.randint(0, 30))), pick.choice(["en", "de", None, ""]), pick.choice("ABCDE"))
            for _ in range(120)]
    rows += [(None, "en", None), ("", "lonely", "A"), ("once only", "fr", "A"), ("", "fr", "B"), ("a " * 90_000, "en", "Z")] + rows[:20]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, term int, n int")
    found = divergence.audit_sources(table, "text", "lang", "source", top_terms=4, slice_sources=slice_sources)
    assert Counter(map(tuple, found.collect())) == source_audit(rows, top=4)
    assert divergence.audit_sources(table.limit(0), "text", "lang", "source").collect() == []


def test_frequencies_of_very_large_counts_are_exact(spark):
    counts, total = [1, 7, 10 ** 12 + 3, 9 * 10 ** 14], 9 * 10 ** 15 - 1
    exact = [10 ** 9 * n // total for n in counts]
    assert divergence._share(np.array(counts), np.array([total])).tolist() == exact
    rows = spark.createDataFrame([(n - 1, total - 5, 5) for n in counts], "n bigint, total bigint, terms bigint")
    assert [r[0] - 1 for r in rows.select(divergence._frequency("n", "total", "terms")).collect()] == exact


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sources_are_compared(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    docs = read_table(spark, folder, "documents").select("text", "lang", "source").collect()
    assert Counter(map(tuple, jobs.compare_sources(spark, folder).collect())) == source_audit(map(tuple, docs))


def filter_steps(rows, labels):
    """``part, order, step`` to the counts of that step, for ``(doc_id, source, text)`` rows and ``(doc_id, quality, toxic)``."""
    marked = [{i for i, *own in labels if own[k] == 1 and i is not None} for k in (0, 1)]
    smallest, parts = {}, defaultdict(list)
    for i, _, text in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, source, text in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        faults = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": i is not None and smallest[text] < i}
        parts[source or ""].append(({x for x, bad in faults.items() if bad}, i in marked[0], i in marked[1]))
    out = {}
    for part, docs in parts.items():
        taken = Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            for k, x in enumerate(order):
                removed = [d for d in docs if x in d[0] and not d[0] & set(order[:k])]
                taken[x] += len(removed)
                out[part, order, k + 1] = [
                    sum(not d[0] & set(order[:k + 1]) for d in docs), len(removed), sum(x in d[0] for d in docs) - len(removed),
                    sum(d[0] == {x} for d in docs), sum(d[1] for d in removed), sum(d[2] for d in removed), x]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = taken[row[-1]]
    return {key: tuple(row) for key, row in out.items()}


@pytest.mark.parametrize("folder", ["made", "sf0.001", "odd"])
def test_filter_audit_equals_brute_force(spark, data_root, tmp_path, folder):
    path = os.path.join(data_root, folder)
    if folder == "made":
        long = " ".join(map(str, range(300)))
        rows = [(1, "a", long), (2, "b", long), (2, "b", long), (1, "a", long), (None, "a", long), (3, None, long), (4, "", None),
                (5, "a", ""), (6, "b", "A B #"), (7, "b", " x " * 250), (8, "c", "X" * 70_000), (9, "a", long + " %"), (10, "b", long + "ABCDEFGHIJKLMNOPQRSTUVWXYZ")]
        path = str(tmp_path)
        spark.createDataFrame(rows, "doc_id int, source string, text string").write.parquet(f"{path}/documents.parquet")
        labels = [(1, 1, 0), (1, 0, 1), (2, 1, 1), (None, 1, 1), (6, None, 1), (99, 1, 1)]
        spark.createDataFrame(labels, "doc_id int, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    rows = [tuple(r) for r in read_table(spark, path, "documents").select("doc_id", "source", "text").collect()]
    labels = [tuple(r) for r in read_table(spark, path, "labels").select("doc_id", "quality", "toxic").collect()]
    found = jobs.audit_document_filters(spark, path).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == filter_steps(rows, labels)
    assert len(found) == 600 * len({s or "" for _, s, _ in rows})


def test_filter_audit_of_nothing(spark, tmp_path):
    spark.createDataFrame([], "doc_id int, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id int, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.audit_document_filters(spark, str(tmp_path)).collect() == []
