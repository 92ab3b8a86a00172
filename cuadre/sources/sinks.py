"""Writers for reports, KPI records and published tables.

Every writer replaces its target (overwrite), so rerunning a job, or rerunning it
after a stop part way, leaves one copy of the output. Outputs are Spark folders
of part files; aggregated reports are small and are written as one part file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV folder, replacing earlier contents.

    Decimal money is written in plain notation; text keeps its surrounding
    blanks; a null is an empty field and an empty string is written quoted
    (``""``), so the two stay apart. Quotes in text are doubled and line breaks
    stay inside the quotes. ``single_file`` is meant for aggregated
    reports whose size does not grow with the data.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_csv` back with its schema.

    An unquoted empty field reads as null and a quoted ``""`` as the empty
    string (the null marker is set to a character that never occurs).
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "\u0000")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a one-row frame as one UTF-8 JSON object indented by two spaces.

    Keys keep the frame's column order; decimals and counts stay JSON numbers.
    """
    text = df.select(
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"pretty": "true"})
        .alias("value")
    )
    text.coalesce(1).write.mode("overwrite").text(path)


def read_json_record(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a record written by :func:`write_json_record`."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def publish_table(
    df: DataFrame,
    table: str,
    path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Replace a catalog table's contents with ``df`` and return the table.

    With ``path`` the table is external and its files live there, which keeps
    them on the shared storage of the cluster.
    """
    writer = df.write.format(file_format).mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)
