"""Reading and writing the stored tables.

Tables are Parquet, one folder or file per table, read with the fixed
schemas of :mod:`tunelake.schemas`.  Parquet files cannot be updated in
place, so every job that changes a table writes a new version to a new
location and never overwrites the table it is reading.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake import schemas
from tunelake.session import use_utc


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a tables folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing has been written yet.

    Any other failure to read is raised: a table that only looks empty would
    be loaded again.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new table version at ``path`` (which must not exist yet)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


TABLE_DEFAULTS = {"is_metal": False, "active": True}


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Conform rows to table ``name``'s fixed schema and fill its defaults.

    Columns are cast with ``try_cast`` (text that does not parse becomes
    NULL), empty text becomes NULL, missing columns are NULL, and the
    defaults apply: ``is_metal`` false, ``active`` true, ``created_date`` now.
    """
    present = set(df.columns)
    cols = []
    for field in schemas.TABLES[name].fields:
        c = F.col(field.name).try_cast(field.dataType) if field.name in present else F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
        if field.name in TABLE_DEFAULTS:
            c = F.coalesce(c, F.lit(TABLE_DEFAULTS[field.name]))
        if field.name == "created_date":
            c = F.coalesce(c, F.current_timestamp())
        cols.append(c.alias(field.name))
    return df.select(*cols)


def sql_source(spark: SparkSession, root: str, query: str, limit: int | None = None) -> DataFrame:
    """Start a pipeline from a SQL query over the stored tables, registered as temporary views.

    Tables missing from ``root`` are skipped; ``limit`` caps a preview.
    """
    for name in schemas.TABLES:
        try:
            read_table(spark, root, name).createOrReplaceTempView(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    out = spark.sql(query)
    return out.limit(limit) if limit is not None else out


@dataclass
class Tables:
    """Lazy accessors for the stored tables under one folder."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        use_utc(self.spark)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def track_history(self) -> DataFrame:
        return self.read("track_history")

    @property
    def artist(self) -> DataFrame:
        return self.read("artist")

    @property
    def artist_tags(self) -> DataFrame:
        return self.read("artist_tags")

    @property
    def similar_artists(self) -> DataFrame:
        return self.read("similar_artists")

    @property
    def track_details(self) -> DataFrame:
        return self.read("track_details")

    @property
    def api_landing(self) -> DataFrame:
        return self.read("api_landing")

    @property
    def play_log(self) -> DataFrame:
        return self.read("play_log")

    @property
    def tag_overrides(self) -> DataFrame:
        return self.read("tag_overrides")
