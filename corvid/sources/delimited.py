"""Record readers for pipe-delimited customer and order lines.

Record files have no header and no quoting; a trailing delimiter is
allowed. Nothing is inferred: positions and types are fixed here and
applied on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.fields import (
    field,
    java_field_count,
    java_fields,
    scanner_field_count,
    split_fields,
    strict_int,
    strict_money,
    try_int,
)

CUSTOMER_FIELDS = 8
ORDER_MIN_FIELDS = 8


def read_delimited(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """``path, line, fields`` from delimited text files, trailing empty fields removed."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    return raw.withColumn("fields", java_fields(F.col("line"), sep))


def filter_field_count(records: DataFrame, n: int, fields: str = "fields") -> DataFrame:
    """Keep records with exactly ``n`` fields."""
    return records.where(F.size(fields) == n)


def project_fields(records: DataFrame, spec: dict[str, tuple[int, str]],
                   fields: str = "fields", strict: bool = True,
                   line: str = "line") -> DataFrame:
    """Pick and cast fields by position: ``{name: (position, type)}``.

    Strict mode raises an error naming the line for a missing field or a
    number that does not parse; lenient mode gives NULL.
    """
    cols = []
    for name, (pos, type_name) in spec.items():
        raw = field(F.col(fields), pos)
        if type_name == "string":
            value = raw
        elif type_name in ("int", "bigint"):
            value = (strict_int(raw, name, F.col(line), type_name) if strict
                     else try_int(raw, type_name))
        elif type_name.startswith("decimal") or type_name == "double":
            value = strict_money(raw, name, F.col(line)) if strict else raw.try_cast("decimal(38,10)")
            if type_name == "double":
                value = value.cast("double")
        else:
            raise ValueError(f"unsupported type {type_name}")
        cols.append(value.alias(name))
    return records.select(*cols)


def customer_counted(lines: DataFrame) -> DataFrame:
    """Customer lines the balance job counts: exactly eight fields after
    trailing empty fields are dropped. Adds the ``fields`` array."""
    with_fields = lines.withColumn("fields", java_fields(F.col("line")))
    return filter_field_count(with_fields, CUSTOMER_FIELDS)


def customer_records(lines: DataFrame, money: bool = False) -> DataFrame:
    """Typed customer records of the counted lines, keeping ``line``.

    ``c_acctbal`` is an exact decimal when ``money`` is set, else a double.
    """
    counted = customer_counted(lines)
    line = F.col("line")
    f = F.col("fields")
    bal = strict_money(field(f, 5), "c_acctbal", line)
    return counted.select(
        strict_int(field(f, 0), "c_custkey", line, "bigint").alias("c_custkey"),
        field(f, 1).alias("c_name"),
        field(f, 2).alias("c_address"),
        strict_int(field(f, 3), "c_nationkey", line, "int").alias("c_nationkey"),
        field(f, 4).alias("c_phone"),
        (bal if money else bal.cast("double")).alias("c_acctbal"),
        field(f, 6).alias("c_mktsegment"),
        field(f, 7).alias("c_comment"),
        line.alias("line"),
    )


def customer_balances(lines: DataFrame) -> DataFrame:
    """``c_nationkey int, c_acctbal decimal`` of counted customer lines (column-pruned)."""
    counted = customer_counted(lines)
    line = F.col("line")
    f = F.col("fields")
    return counted.select(
        strict_int(field(f, 3), "c_nationkey", line, "int").alias("c_nationkey"),
        strict_money(field(f, 5), "c_acctbal", line).alias("c_acctbal"),
    )


def customer_rejects(lines: DataFrame) -> DataFrame:
    """``path, line, n_fields`` for customer lines without exactly eight fields."""
    n = java_field_count(F.col("line"))
    return (lines.select("path", "line", n.cast("int").alias("n_fields"))
            .where(F.col("n_fields") != CUSTOMER_FIELDS))


def _order_parts(lines: DataFrame) -> tuple[DataFrame, Column, Column]:
    with_fields = lines.withColumn("fields", split_fields(F.col("line")))
    return with_fields, F.col("fields"), scanner_field_count(F.col("line"))


def order_records(lines: DataFrame, extra: dict[str, tuple[int, str]] | None = None,
                  keep_line: bool = False) -> DataFrame:
    """``o_orderkey bigint, o_orderpriority string, o_shippriority int``.

    Fields 0, 5 and 7; later fields (a comment holding '|') are ignored.
    A line with fewer than eight fields or an unparsable key or ship
    priority raises an error naming the line.
    """
    df, f, n = _order_parts(lines)
    line = F.col("line")
    checked = F.when(n >= ORDER_MIN_FIELDS, f).otherwise(
        F.raise_error(F.concat(F.lit("order line has fewer than 8 fields: "), line)))
    df = df.withColumn("fields", checked)
    cols = [
        strict_int(field(f, 0), "o_orderkey", line, "bigint").alias("o_orderkey"),
        field(f, 5).alias("o_orderpriority"),
        strict_int(field(f, 7), "o_shippriority", line, "int").alias("o_shippriority"),
    ]
    for name, (pos, type_name) in (extra or {}).items():
        raw = field(f, pos)
        cols.append((raw if type_name == "string" else strict_int(raw, name, line, type_name)).alias(name))
    if keep_line:
        cols.append(line)
    return df.select(*cols)


def order_records_lenient(lines: DataFrame) -> DataFrame:
    """Every order line with NULL for unreadable fields and the first problem found.

    ``problem`` is NULL for a good line, else 'short', 'bad_key' or 'bad_ship'.
    """
    df, f, n = _order_parts(lines)
    key = try_int(field(f, 0), "bigint")
    ship = try_int(field(f, 7), "int")
    short = n < ORDER_MIN_FIELDS
    problem = (F.when(short, "short").when(key.isNull(), "bad_key")
               .when(ship.isNull(), "bad_ship"))
    # Fields past the scanner's count do not exist for it.
    return df.select(
        F.when(n > 0, key).alias("o_orderkey"),
        F.when(n > 5, field(f, 5)).alias("o_orderpriority"),
        F.when(n > 7, ship).alias("o_shippriority"),
        problem.alias("problem"),
        F.col("path"),
        F.col("line"),
    )
