"""Scans of the input tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.functions.ids import is_valid_feed_id
from xrefspark.schemas import REGISTRY_COLUMNS, TABLES


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    The schema is given, never inferred, so column pruning and filter pushdown
    reach the Parquet scan.
    """
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry with its 13 declared columns, values unchanged."""
    return scan_table(spark, tables_dir, "accession").select(*REGISTRY_COLUMNS)


class Tables:
    """Lazy handles on the tables of one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return scan_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    @property
    def registry(self) -> DataFrame:
        return scan_registry(self.spark, self.tables_dir)

    @property
    def feed(self) -> DataFrame:
        """The staged feed: valid lines of the raw ID list, repeats kept."""
        return staged_lines(self.id_feed)


def staged_lines(id_feed: DataFrame) -> DataFrame:
    """Rows of the raw ID list that can be staged (a bag: every repeat stays)."""
    return id_feed.where(is_valid_feed_id("ext_id"))


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict[str, str],
    split_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read one of the tables from a database with Spark's JDBC source, cast to its declared schema.

    With ``split_column`` and ``bounds`` the read is split into ``partitions``
    parallel range queries (for the registry, ``accession_key``); without them
    one connection reads the whole table, which only suits the small lookups.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if split_column is not None and bounds is not None:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    df = reader.load()
    schema = TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_jdbc_rows(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append registry rows to a database table through Spark's JDBC sink."""
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
