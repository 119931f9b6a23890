"""Reading comma-separated text.

Options are set per read, never on the session: a header line, ``"`` as both quote and
escape character (RFC 4180 doubled quotes), and no trimming of field text.

Files are split across tasks by line. A quoted field holding a line break needs
``multiline=True``, which reads each file in one task; that suits small files (a zone
lookup) and text known to hold line breaks, not large exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer: bool = False,
    multiline: bool = False,
    strict: bool = False,
    null_text: str | None = None,
) -> DataFrame:
    """Reads CSV with a header.

    With ``strict`` a line with too few or too many fields fails the job. A quoted empty field
    is read as null unless ``null_text`` names another text for it.

    With ``schema`` the columns are read as declared (no inference pass). With
    ``infer`` the types are detected from the data and integer columns widened to
    ``bigint``. Otherwise every column is text, named by the header, so nothing is lost
    before the caller types it (leading zeros, null tokens, odd timestamps).
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    if strict:
        reader = reader.option("mode", "FAILFAST")
    if null_text is not None:
        reader = reader.option("nullValue", null_text)
    if schema is not None:
        return reader.schema(schema).csv(path)
    if infer:
        return widen_integers(reader.option("inferSchema", "true").csv(path))
    return reader.csv(path)


def widen_integers(df: DataFrame) -> DataFrame:
    """Casts ``byte``, ``short`` and ``int`` columns to ``bigint``."""
    small = (T.ByteType, T.ShortType, T.IntegerType)
    return df.select(
        *[
            df[f"`{f.name}`"].cast("bigint").alias(f.name) if isinstance(f.dataType, small) else df[f"`{f.name}`"]
            for f in df.schema.fields
        ]
    )


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The header names exactly as written (reads the first line only).

    Spark renames duplicate headers while reading; callers that must notice duplicates
    look here.
    """
    first = spark.read.options(**{**CSV_OPTIONS, "header": "false"}).csv(path).first()
    return [] if first is None else [("" if v is None else v) for v in first]
