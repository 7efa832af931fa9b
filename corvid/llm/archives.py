"""Convert ARC archives, the format web crawls were stored in before WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of all later
header lines; each record is such a line and as many bytes as it declares.
The converter makes the WARC fields that ARC lacks: record ids, ISO
timestamps, record types and digests. A payload that was archived before is
stored once; other records refer to it.

A WARC record ends with two line breaks after its content, so Spark's text
writer writes the archives, with these as line separator. They go to any store
that Spark can write to, compressed with gzip.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.sizing import materialize

#: Header fields of the two ARC versions, for files whose version block doesn't list them.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
          "Filename", "Archive-length"],
}

RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("date", pa.string()),
    ("ip", pa.string()), ("mime", pa.string()), ("http_headers", pa.map_(pa.string(), pa.string())),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
    ("header_bytes", pa.int64()), ("block", pa.binary())])
RECORD_FIELDS = ("record_id string, record_type string, url string, date string, ip string, mime string, "
                 "http_headers map<string,string>, payload_bytes bigint, payload_digest string, refers_to string, "
                 "header_bytes bigint, block binary")

#: Bytes of records passed on at once.
BATCH_BYTES = 8 << 20


def _opened(content: bytes) -> BinaryIO:
    """The archive's bytes, decompressed if it is gzipped."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def http_parts(block: bytes) -> tuple[dict[str, str], int]:
    """Headers of an HTTP response, by lower-case name, and where its payload begins (0 if it isn't one)."""
    if not block.startswith(b"HTTP/"):
        return {}, 0
    end = re.search(rb"\r?\n\r?\n", block)
    lines = block[:end.start() if end else len(block)].decode("latin-1").splitlines()[1:]
    headers = {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines) if colon}
    return headers, end.end() if end else len(block)


def iso_date(date: str) -> str:
    """A WARC timestamp from the up to 14 digits of an ARC date; missing parts are the earliest."""
    digits = re.sub(r"\D", "", date)[:14]
    digits += "00000101000000"[len(digits):]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """Records of one ARC file after its version block, with the fields of ``RECORD``.

    Raises ``ValueError`` where the file ends before a declared length.
    """
    stream, fields = _opened(content), []
    while True:
        at, line = stream.tell(), stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        # The length is the last field; a version 1 address may hold spaces.
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        try:
            length = int(values[-1])
        except ValueError:
            raise ValueError(f"{name}: no record header at byte {at}: {line[:80]!r}") from None
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"{name}: the record at byte {at} has {len(block)} of {length} bytes")
        if line.startswith(b"filedesc:"):
            version, _, listed = block.decode("latin-1").partition("\n")
            fields = listed.split("\n")[0].split() or ARC_FIELDS[version.split()[0]]
            continue
        if not fields:
            raise ValueError(f"{name}: it doesn't begin with a version block")
        spare = len(values) - len(fields)
        row = dict(zip(fields, [" ".join(values[:spare + 1]), *values[spare + 1:]]))
        headers, start = http_parts(block)
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>",
            "record_type": "response" if start else "resource", "url": row["URL"], "date": iso_date(row["Archive-date"]),
            "ip": row.get("IP-address"), "mime": row.get("Content-type"), "http_headers": headers,
            "payload_bytes": length - start, "payload_digest": hashlib.sha1(memoryview(block)[start:]).hexdigest(),
            "refers_to": None, "header_bytes": start, "block": block}


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """Records of one WARC file with the fields of ``RECORD``; lengths and digests are those of the bytes read.

    A record that refers to another has that one's digest and no length.
    """
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: a record begins with {line[:80]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode().partition(":")
            fields[key.lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"{name}: record {fields['warc-record-id']} has {len(block)} of {length} bytes")
        headers, start = http_parts(block)
        revisit = fields["warc-type"] == "revisit"
        yield {
            "record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "ip": fields.get("warc-ip-address"),
            "mime": fields.get("warc-identified-payload-type"), "http_headers": headers,
            "payload_bytes": None if revisit else length - start,
            "payload_digest": fields["warc-payload-digest"].partition(":")[2] if revisit
            else hashlib.sha1(memoryview(block)[start:]).hexdigest(),
            "refers_to": fields.get("warc-refers-to"), "header_bytes": start, "block": block}


def _records(files: DataFrame, read, block: bool) -> DataFrame:
    """Records of archive files ``path, content``; without ``block`` only what describes them."""
    names = RECORD.names if block else RECORD.names[:-1]
    schema = pa.schema([RECORD.field(n) for n in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                for row in read(path.as_py(), content.as_py()):
                    size += 500 + len(row["block"]) * block
                    rows.append({n: row[n] for n in names})
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    fields = RECORD_FIELDS if block else RECORD_FIELDS.removesuffix(", block binary")
    return files.select("path", "content").mapInArrow(parse, fields)


def read_arc(files: DataFrame, block: bool = True) -> DataFrame:
    """Records of ARC files, given as Spark's ``binaryFile`` source reads them."""
    return _records(files, arc_records, block)


def read_warc(spark: SparkSession, folder: str, block: bool = True) -> DataFrame:
    """Records of all WARC files in ``folder``, each file read by one task."""
    return _records(spark.read.format("binaryFile").load(folder), warc_records, block)


def repeated_payloads(records: DataFrame, newest: Column, least_bytes: int) -> DataFrame:
    """``record_id, refers_to`` for records whose payload another record stores.

    Of equal payloads of at least ``least_bytes`` bytes, the record with the
    largest ``newest`` stores it (of several, that with the largest id).
    """
    short = records.where(F.col("payload_bytes") >= least_bytes).select(
        "record_id", "payload_digest", "payload_bytes", newest.alias("newest"))
    # Stored, so that a payload that very many records share is dealt over several tasks when joined.
    short = materialize(short, "payloads")
    kept = short.groupBy("payload_digest", "payload_bytes").agg(
        F.count("*").alias("n"), F.max(F.struct("newest", "record_id"))["record_id"].alias("refers_to"))
    kept = materialize(kept.where("n > 1").drop("n"), "kept_payloads")
    return short.join(kept, ["payload_digest", "payload_bytes"]).where("record_id <> refers_to").select(
        "record_id", "refers_to")


def arc_to_warc(files: DataFrame, folder: str, newest: Column, least_bytes: int = 1000) -> None:
    """Write the records of ARC ``files`` (``path, content``) as WARC archives into the new ``folder``.

    Repeated payloads become ``revisit`` records as ``repeated_payloads``
    says; these keep their HTTP headers. ``newest`` is an expression over the
    columns of ``read_arc``. Files without records make no archive.
    """
    revisits = repeated_payloads(read_arc(files, block=False), newest, least_bytes)
    records = read_arc(files).join(materialize(revisits.withColumnRenamed("refers_to", "original"), "revisits"),
                                   "record_id", "left")
    again = F.col("original").isNotNull()
    kept = F.when(again, F.substring("block", F.lit(1), F.col("header_bytes").cast("int"))).otherwise(F.col("block"))

    def field(name: str, value: Column) -> Column:
        """A header line, left out where there is no value; a value is kept to one line."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))

    digest = F.concat(F.lit("sha1:"), F.col("payload_digest"))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), field("WARC-Type", F.when(again, "revisit").otherwise(F.col("record_type"))),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Identified-Payload-Type", F.col("mime")), field("WARC-Payload-Digest", digest),
        field("WARC-Refers-To", F.col("original")),
        field("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        field("Content-Type", F.when(F.col("header_bytes") > 0, "application/http; msgtype=response")
              .otherwise(F.col("mime"))),
        F.lit("Content-Length: "), F.octet_length(kept).cast("string"), F.lit("\r\n\r\n"))
    (records.select(F.concat(head.cast("binary"), kept).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def stored_payloads(records: DataFrame, name: Column, alias: str) -> DataFrame:
    """How each record of ``read_warc`` holds its payload, with records known by ``name``.

    Returns ``alias, payload_bytes, payload_digest, record_type, refers_to``,
    the last being the name of the record that stores the payload, if another does.
    """
    records = materialize(records.select(name.alias(alias), "record_id", "payload_bytes", "payload_digest",
                                         "record_type", "refers_to"), "archived")
    stored = records.where("record_type <> 'revisit'")
    originals = stored.select(F.col("record_id").alias("refers_to"), F.col(alias).alias("original"),
                              F.col("payload_bytes").alias("original_bytes"))
    again = records.where("record_type = 'revisit'").join(originals, "refers_to", "left")
    return (stored.select(alias, "payload_bytes", "payload_digest", "record_type",
                          F.lit(None).cast(records.schema[alias].dataType).alias("refers_to"))
            .union(again.select(alias, "original_bytes", "payload_digest", "record_type", "original")))
