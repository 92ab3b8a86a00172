"""Readers for the origination, ledger and risk feeds.

Columns are always bound by name and cast to the declared schema, so a reordered
extract or an extra column never shifts values into the wrong field. Parquet
extracts keep NaN as stored (the quality views report it); enrichment turns NaN
PD and LGD into nulls.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.config import LEDGER, ORIGINATIONS, RISK
from cuadre.sources.schemas import FEED_SCHEMAS

# Field values that stand for "missing" in CSV extracts, matched exactly.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")


def feed_path(data_dir: str, name: str) -> str:
    """Location of one feed's Parquet extract inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def check_columns(available: Iterable[str], schema: T.StructType, what: str) -> None:
    """Fail before reading rows when a required column is absent."""
    present = set(available)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, what: str = "feed") -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to their types."""
    check_columns(df.columns, schema, what)
    return df.select(*[_quoted(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet feed and conform it to its declared schema."""
    return conform(spark.read.parquet(path), schema, path)


def read_feeds(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three feeds of a data folder: originations, ledger, risk.

    With ``file_format="csv"`` each feed is ``<name>.csv``, a file or a folder of headed extracts.
    """
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"unknown feed format {file_format}")
    originations, ledger, risk = (
        read_feed(spark, feed_path(data_dir, name), FEED_SCHEMAS[name])
        if file_format == "parquet"
        else read_feed_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", FEED_SCHEMAS[name])
        for name in (ORIGINATIONS, LEDGER, RISK)
    )
    return originations, ledger, risk


def _parse(raw: Column, field: T.StructField, null_tokens: Sequence[str]) -> Column:
    value = F.when(raw.isin(list(null_tokens)), F.lit(None)).otherwise(raw)
    if isinstance(field.dataType, T.StringType):
        return value.alias(field.name)
    typed = value.try_cast(field.dataType)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        typed = F.nanvl(typed, F.lit(None).cast(field.dataType))
    failed = value.isNotNull() & value.try_cast(field.dataType).isNull()
    if isinstance(field.dataType, T.DecimalType):
        # more decimals than the column holds would be rounded away
        failed = failed | F.coalesce(value.try_cast(T.DecimalType(38, 18)) != value.try_cast(field.dataType), F.lit(False))
    message = F.concat(
        F.lit(f"cannot parse {field.name} as {field.dataType.simpleString()}: "),
        value,
    )
    return F.when(failed, F.raise_error(message)).otherwise(typed).alias(field.name)


def scan_csv_files(spark: SparkSession, path: str) -> list[tuple[str, tuple[str, ...], bool]]:
    """Every CSV file with its header's columns, and whether quoted text in it holds line breaks.

    One pass that reads files in parts: a quoted line break leaves lines with an
    odd number of quotes on both its sides.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))
    first = F.min_by(F.when(F.col("file_block_start") == 0, F.col("value")), "at")
    lines = lines.withColumns({"odd": quotes % 2 == 1, "at": F.monotonically_increasing_id()})
    blocks = lines.groupBy("file_path", "file_block_start").agg(first.alias("header"), F.bool_or("odd").alias("odd"))
    files = blocks.groupBy("file_path").agg(F.max("header").alias("header"), F.bool_or("odd").alias("odd")).collect()
    return sorted((f["file_path"], tuple(next(csv.reader([f["header"].removeprefix("\ufeff")]), [])), f["odd"]) for f in files)


def read_feed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read headed UTF-8 CSV extracts into the declared schema.

    Every file's own header names its columns, in any order. Required columns are
    checked before any row is read. Quotes inside quoted text are doubled. A large
    file is split between tasks, unless quoted text in it holds line breaks: such a
    file is read by one task. Fields equal to one of ``null_tokens`` become null,
    including NaN in floating-point columns. Text keeps its case, blanks and
    Unicode form. A value that cannot be parsed as its type, or holds more decimals
    than its column, fails the job.
    """
    options = {"header": True, "encoding": "UTF-8", "escape": '"'}
    files = scan_csv_files(spark, path)
    parts = []
    for header, broken in sorted({(h, b) for _, h, b in files}):
        check_columns(header, schema, path)
        as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
        own = [f for f, h, b in files if (h, b) == (header, broken)]
        raw = spark.read.schema(as_text).options(**options, multiLine=broken, enforceSchema=False, mode="FAILFAST").csv(own)
        parts.append(raw.select([_parse(_quoted(f.name), f, null_tokens) for f in schema.fields]))
    if not parts:
        raise ValueError(f"{path} holds no files")
    return reduce(DataFrame.unionByName, parts)
