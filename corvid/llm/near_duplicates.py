"""Groups of documents whose sets of word shingles overlap almost wholly.

Every set gets a signature of 40 minimum hashes of 12 bits, five to a chunk.
Two signatures that differ in at most 15 places differ in at most one place of
some chunk, so documents that agree on a chunk with any one of its places left
out are all the pairs within that distance. A pair with a similarity of 0.8
differs in 8 places on average and is missed with a chance below 1 in 30,000.

Documents that meet in such a bucket aren't compared pair by pair. First each
is compared with the bucket's centre, its member with the most acquaintances;
this joins nearly all that belong together. Only members of a bucket that are
still in different groups are then compared with each other. A sketch of each
set sorts out most pairs, and full sets decide on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.components import connected_components
from corvid.llm.words import SPACED, find_words, mix, shingle_hashes, text_blocks
from corvid.operators.sizing import materialize

CHUNKS, PLACES, PLACE_BITS = 8, 5, 12
#: The sketch parts hash values into so many ranges, and keeps if a range is used and a bit of its smallest value.
RANGES = 1024
#: How many standard errors a sketch's estimate may fall short of the wanted similarity.
ERRORS = 4
#: Members of a bucket that are compared in one task at most, twice over.
BLOCK_MEMBERS = 4096

_FACTORS = mix(np.arange(1, CHUNKS * PLACES + 1, dtype=np.uint64)) | np.uint64(1)
_RANGE_STARTS = np.arange(RANGES, dtype=np.uint64) << np.uint64(64 - RANGES.bit_length() + 1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text.

    A text of fewer than ``size`` words, but not none, has its whole word
    sequence as the one shingle.
    """
    for first, last, data, offsets in text_blocks(texts):
        words = find_words(data, offsets, SPACED)
        shingles = shingle_hashes(words.hashes, size)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            yield np.unique(shingles[a:b - size + 1] if b - a >= size else shingle_hashes(words.hashes[a:b], b - a or 1))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit value for each chunk: its places, ``PLACE_BITS`` bits each."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[k:k + 2048] * _FACTORS[:, None]).min(axis=1), out=low)
    places = mix(low).reshape(CHUNKS, PLACES) & np.uint64((1 << PLACE_BITS) - 1)
    return np.bitwise_or.reduce(places << np.arange(0, PLACES * PLACE_BITS, PLACE_BITS, dtype=np.uint64), axis=1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The set's size, then which ranges of hash values it uses, then a bit of the smallest value in each."""
    first = np.searchsorted(shingles, _RANGE_STARTS)
    used = first < np.r_[first[1:], len(shingles)]
    bits = used & (shingles[np.minimum(first, len(shingles) - 1)] & np.uint64(1)).astype(bool)
    return np.r_[np.uint64(len(shingles)), np.packbits(np.r_[used, bits]).view(np.uint64)]


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for s in shingle_sets(batch.column(1), size):
            rows.append((len(s), int(s.sum().view(np.int64)), int(mix(s ^ np.uint64(size)).sum().view(np.int64)),
                         signature(s).view(np.int64), sketch(s).view(np.int64)) if len(s) else (0, None, None, None, None))
        long = pa.int64()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(
                zip(*rows), (long, long, long, pa.list_(long), pa.list_(long))))] if rows else
            [batch.column(0), *(pa.array([], t) for t in (long, long, long, pa.list_(long), pa.list_(long)))],
            names=["id", "n_shingles", "set_a", "set_b", "signature", "sketch"])


def _bucket_keys() -> Column:
    """A document's buckets: each chunk of its signature with each place left out once."""
    return F.array(*(F.xxhash64(F.lit(c * PLACES + p), F.col("signature")[c].bitwiseAND(F.lit(_without(p))))
                     for c in range(CHUNKS) for p in range(PLACES)))


def _without(place: int) -> int:
    """A mask of all places of a chunk but one."""
    return (1 << PLACES * PLACE_BITS) - 1 & ~((1 << PLACE_BITS) - 1 << place * PLACE_BITS)


def may_be_alike(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether sets may have a similarity of ``least``; the last axis has a set's size, then its sketch.

    The sizes alone exclude some pairs for certain. For others the sketches
    give an estimate with a standard error: ranges with different smallest
    values agree on the bit by chance, and a range with several values shows
    only one of them.
    """
    used, bits = slice(1, 1 + RANGES // 64), slice(1 + RANGES // 64, None)
    sizes = a[..., 0].astype(float), b[..., 0].astype(float)

    def count(values: np.ndarray) -> np.ndarray:
        return np.bitwise_count(values).sum(axis=-1, dtype=np.int64)

    either, shared = count(a[..., used] | b[..., used]), a[..., used] & b[..., used]
    both, differ = count(shared), count((a[..., bits] ^ b[..., bits]) & shared)
    hidden = np.maximum(0, 1 - either * (1 + least) / (sizes[0] + sizes[1]))
    error = np.sqrt(2 * differ + least * (1 - least) * either * hidden + 1)
    return (np.minimum(*sizes) >= (least - 1e-9) * np.maximum(*sizes)) & (
        both - 2 * differ + ERRORS * error >= least * either)


def _meet_first(a: np.ndarray, b: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether bucket ``place`` is the first that both signatures are in, so that a pair is made once."""
    masks = np.array([_without(p) for p in range(PLACES)], np.uint64)
    same = ((a ^ b)[..., None] & masks) == 0
    return same.reshape(*same.shape[:-2], CHUNKS * PLACES).argmax(axis=-1) == place


def _matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix of unsigned 64-bit values."""
    return lists.flatten().to_numpy().view(np.uint64).reshape(len(lists), -1)


def _filter_pairs(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            near = may_be_alike(_matrix(batch.column(2)), _matrix(batch.column(3)), least)
            yield batch.select([0, 1]).filter(pa.array(near))


def _pair_members(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs ``a, b`` of bucket members in different groups; rows come sorted by bucket and its blocks."""
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ids, groups, place = (rows.column(c).to_numpy() for c in ("id", "component", "place"))
        block = rows.column("block").to_numpy()
        signatures, sketches = (_matrix(rows.column(c).combine_chunks()) for c in ("signature", "sketch"))
        low, high = int(rows.column("low")[0].as_py()), int(rows.column("high")[0].as_py())
        own, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = [np.empty((2, 0), np.int64)]
        for k in own.tolist():
            rest = other[(groups[other] != groups[k]) & ((ids[other] > ids[k]) if low == high else True)]
            rest = rest[_meet_first(signatures[k], signatures[rest], place[k])]
            rest = rest[may_be_alike(sketches[k], sketches[rest], least)]
            found.append(np.stack([np.full(len(rest), k), rest]))
        left, right = (rows.column("id").take(pa.array(x)) for x in np.concatenate(found, axis=1))
        return pa.Table.from_arrays([left, right], names=["a", "b"])

    made, waiting = [], None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, table]) if waiting else table
        names = np.stack([waiting.column(c).to_numpy() for c in ("key", "low", "high")])
        edges = np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *edges[:-1]], edges):
            made.append(pairs(waiting.slice(start, end - start)))
        waiting = waiting.slice(edges[-1]) if len(edges) else waiting
        if made:
            yield from pa.concat_tables(made).to_batches()
            made = []
    if waiting:
        yield from pairs(waiting).to_batches()


def similar_groups(docs: DataFrame, doc_id: str, text: str, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` for each document row.

    Documents are linked if their sets of ``shingle``-word runs have a Jaccard
    similarity of ``percent`` % or more; ``component_id`` is the smallest id
    reachable over links, the document's own included. Words lie between white
    space and A-Z count as a-z. A document without words is linked with
    nothing. Rows may repeat; a row without an id takes part, but no other
    document is reached through it.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    described = materialize(source.mapInArrow(
        lambda batches: _describe(batches, shingle),
        f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, signature array<bigint>, sketch array<bigint>"),
        "signatures")
    # Equal sets are one node, known by their smallest id.
    nodes = materialize(
        described.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "signature", "sketch")).alias("n")).select("set_a", "set_b", "n.*"), "nodes")
    keys = nodes.select("id", F.posexplode(_bucket_keys()).alias("place", "key"))
    shared = materialize(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = materialize(keys.join(shared, "key"), "members")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs ``a, b`` that are linked by their full sets, which are made for documents in pairs only."""
        pairs = materialize(pairs, "pairs")
        paired = materialize(pairs.select("a").union(pairs.select("b")).distinct().toDF("id"), "paired")
        sets = materialize(_sets_of(source.join(paired, "id", "left_semi"), shingle, kind), "sets")
        common = F.size(F.array_intersect("set_of_a", "set_of_b"))
        union = F.size("set_of_a") + F.size("set_of_b") - common
        return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_of_a")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_of_b")), "b")
                .where(100 * common >= percent * union).select("a", "b"))

    least = percent / 100
    known = nodes.join(members.groupBy("id").agg(F.sum("size").alias("mates")), "id").select(
        "id", "mates", "signature", "sketch")
    known = materialize(known, "known")
    centres = materialize(members.join(known.select("id", "mates"), "id").groupBy("key").agg(
        F.max(F.struct("mates", "id"))["id"].alias("a")), "centres")
    pairs = members.join(centres, "key").where("id <> a").select("a", F.col("id").alias("b")).distinct()
    pairs = (pairs.join(known.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
             .join(known.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
             .select("a", "b", "sketch_a", "sketch_b")
             .mapInArrow(lambda batches: _filter_pairs(batches, least), f"a {kind}, b {kind}"))
    groups = materialize(connected_components(confirmed(pairs)), "groups")

    # Buckets whose members are in different groups still.
    placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "place", "size", "id", F.coalesce("component", "id").alias("component"))
    placed = materialize(placed, "placed")
    open_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_keys = materialize(open_keys.where("low <> high").select("key"), "open_buckets")
    # A large bucket is split into blocks, and every two blocks meet in a task.
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS)
    block = F.pmod(F.xxhash64("id"), blocks)
    left = placed.join(open_keys, "key").join(known.drop("mates"), "id").select(
        "key", "place", "id", "component", "signature", "sketch", block.alias("block"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    left = left.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    rest = left.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(
        lambda batches: _pair_members(batches, least), f"a {kind}, b {kind}")
    rest = confirmed(rest)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))

    grouped = materialize(nodes.select("set_a", "set_b", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
                          .select("set_a", "set_b", F.coalesce("component", "id").alias("component_id")), "grouped")
    return described.join(grouped, ["set_a", "set_b"], "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def _sets_of(docs: DataFrame, size: int, kind: str) -> DataFrame:
    """``id, shingles`` of documents ``id, text``, each id once."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["id", "shingles"])

    return docs.mapInArrow(make, f"id {kind}, shingles array<bigint>")
