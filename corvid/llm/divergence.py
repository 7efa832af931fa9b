"""How the sources of a corpus differ in their words, language by language.

A text becomes terms in two steps over its bytes: one translation table turns
letters to lower case and all separators to blanks, and splitting at blanks
leaves the terms. Tasks count them per document and send on one row for each
term and source, with its occurrences and the documents that hold it.

Sources are compared by the relative frequency of every term. Frequencies are
whole numbers of a billionth, and one more occurrence is counted for each term
than there is, so that a term a source lacks isn't infinitely surprising.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.sizing import join_small, materialize

#: Counted terms that a task holds before it sends them on.
HELD_TERMS = 500_000
#: Bytes of a text split into terms at once.
CHUNK_BYTES = 1 << 20
#: Sources are broadcast up to this many rows.
BROADCAST_ROWS = 1_000_000
#: Sources that are compared with all others in one pass over the terms.
SLICE_SOURCES = 256
#: Terms times sources compared at once.
BLOCK_CELLS = 1 << 20
#: A frequency of one.
WHOLE = 1_000_000_000

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b in _LETTERS else 32 for b in range(256))


def count_document(text: bytes) -> Counter[bytes]:
    """How often each term occurs: runs of ASCII letters and characters beyond ASCII, A-Z as a-z."""
    found: Counter[bytes] = Counter()
    start = 0
    while start < len(text):
        end = start + CHUNK_BYTES
        while end < len(text) and _TABLE[text[end]] != 32:  # only between terms
            end += 1
        found.update(text[start:end].translate(_TABLE).split())
        start = end
    return found


def source_terms(docs: DataFrame, text: str, language: str, source: str) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of each term in each source, in partial counts.

    A null text has no terms; a null language or source is the empty one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: defaultdict[tuple, Counter] = defaultdict(Counter)
        holders: defaultdict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for group, terms in totals.items():
                size, own = len(terms), holders[group]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * size, pa.string()) for name in group]
                    + [pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()),
                       pa.array([own[t] for t in terms], pa.int64())], names=["lang", "source", "term", "n", "docs"])
            totals.clear()
            holders.clear()

        for batch in batches:
            for group, own in zip(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()),
                                  batch.column(2).cast(pa.binary())):
                found = count_document(own.as_py() or b"")
                totals[group].update(found)
                holders[group].update(found.keys())
            if sum(map(len, totals.values())) > HELD_TERMS:
                yield from counted()
        yield from counted()

    rows = docs.select(_name(language), _name(source), F.col(text).cast("string"))
    return rows.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")


def _name(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _frequency(n: str, total: str, terms: str) -> Column:
    return F.expr(f"1 + (CAST({WHOLE} AS DECIMAL(10, 0)) * CAST({n} + 1 AS DECIMAL(19, 0))) div ({total} + {terms})")


def _surprise(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def audit_sources(docs: DataFrame, text: str, language: str, source: str, least_docs: int = 3,
                  top_terms: int = 200, slice_sources: int = SLICE_SOURCES) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart within its language.

    Terms count that at least ``least_docs`` documents of the language hold.
    Part ``pair`` has each other source as ``item``, with the surprise of the
    source's frequencies p at the other's q, (p - q)² / q in whole numbers,
    summed over all terms. Part ``term`` has the ``top_terms`` terms that are
    most surprising in the source given their frequency in the language,
    among those it uses more often. Ties go to the smaller item in the order
    of UTF-8 bytes. Without any terms, all sources of a language are alike.
    """
    counts = source_terms(docs, text, language, source).repartition("lang", "term")
    by_source = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A term's row lists the sources that use it; the tasks have added up each source's documents already.
    terms = materialize(by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("docs") >= least_docs).drop("docs"), "terms")
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    used = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("uses").alias("_use"))
    used = used.select("lang", "term", "lang_n", "_use.source", "_use.n")
    groups = (docs.select(_name(language).alias("lang"), _name(source).alias("source")).distinct()
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(languages, "lang", "left").fillna(0))
    groups = materialize(groups, "sources")

    p, q = _frequency("n", "total", "terms"), _frequency("lang_n", "lang_total", "terms")
    scored = join_small(used, groups, ["lang", "source"], "inner", BROADCAST_ROWS).withColumns({"p": p, "q": q}).where("p > q")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    words = scored.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _surprise("p", "q").alias("value"))
    words = words.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item")
    pairs = pairs.join(_differences(terms, groups, slice_sources), ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(words)


def _differences(terms: DataFrame, groups: DataFrame, slice_sources: int) -> DataFrame:
    """``lang, source, item, value``: the surprise of each source at each other one, summed over all terms.

    The result has a row for each two sources of a language, so these are few
    enough to be known to every task. A task adds up the differences over its
    terms for ``slice_sources`` sources of each language at a time.
    """
    known: dict[str, dict] = {}
    for row in groups.where("terms > 0").orderBy("lang", "source").toLocalIterator():
        own = known.setdefault(row.lang, {"names": [], "sizes": []})
        own["names"].append(row.source)
        own["sizes"].append(row.total + row.terms)
    for own in known.values():
        own["place"] = {name: k for k, name in enumerate(own["names"])}
        own["sizes"] = np.array(own["sizes"], np.int64)[:, None]

    def compare(first: int):
        own_rows = slice(first, first + slice_sources)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {lang: np.zeros((len(own["names"][own_rows]), len(own["names"])), np.int64)
                    for lang, own in known.items()}
            for batch in batches:
                langs = batch.column(0).to_pylist()
                rows = defaultdict(list)
                for lang, uses in zip(langs, batch.column(1).to_pylist()):
                    rows[lang].append(uses)
                for lang, uses in rows.items():
                    own = known[lang]
                    step = max(1, BLOCK_CELLS // len(own["names"]))
                    for a in range(0, len(uses), step):
                        sums[lang] += _compare_block(uses[a:a + step], own, own_rows)
            for lang, total in sums.items():
                names, at = known[lang]["names"], np.nonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at[0]), pa.string()), pa.array([names[first + k] for k in at[0].tolist()], pa.string()),
                     pa.array([names[k] for k in at[1].tolist()], pa.string()), pa.array(total[at])],
                    names=["lang", "source", "item", "value"])
        return add

    most = max((len(own["names"]) for own in known.values()), default=1)
    parts = [terms.select("lang", "uses").mapInArrow(compare(first), "lang string, source string, item string, value bigint")
             for first in range(0, most, slice_sources)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _share(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``WHOLE * counts // sizes``, exact for sizes up to 9e15: three more digits at a time."""
    share, rest = np.divmod(counts, sizes)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, sizes)
        share = share * 1000 + digits
    return share


def _compare_block(uses: list[list[dict]], own: dict, own_rows: slice) -> np.ndarray:
    """Summed surprise of the sources ``own_rows`` at every source, over some terms."""
    counts = np.zeros((len(own["names"]), len(uses)), np.int64)
    for k, sources in enumerate(uses):
        for use in sources:
            counts[own["place"][use["source"]], k] = use["n"]
    frequencies = 1 + _share(counts + 1, own["sizes"])
    each = [((p - frequencies) ** 2 // frequencies).sum(axis=1) for p in frequencies[own_rows]]
    return np.array(each, np.int64).reshape(-1, len(frequencies))
