"""Headed CSV lookup files for the dimensions.

A field holding a comma, a double quote or a line break is enclosed in
double quotes with inner quotes doubled; NULL and empty text are both an
empty field; timestamps are UTC text to the microsecond.  Reading uses the
table's fixed schema and multi-line records, and a field that does not
parse as its type becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_lookup(dim: DataFrame, path: str, columns: list[str], single_file: bool = True) -> str:
    """Write ``dim`` as a headed CSV lookup with ``columns`` in that order.

    A lookup consumer reads one file, so by default a single task writes it;
    dimensions are small next to plays.  ``single_file=False`` writes one
    headed part per partition instead.
    """
    out = dim.select(*columns)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_lookup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV lookup with a fixed schema; quoted line breaks stay inside one record."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
