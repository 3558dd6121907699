"""Relational database tables through Spark's JDBC data source.

Connection options (URL, user, password, driver) come from the caller; no
credentials live in this package. Writes go through Spark's batched inserts,
and any failed insert fails the job rather than skipping rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_replace(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None,
                  batch_size: int = 10000) -> None:
    """Drop and recreate ``table`` with the rows of ``df``."""
    (df.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table).option("truncate", "false")
     .option("batchsize", batch_size).options(**dict(options or {})).save())


def write_append(df: DataFrame, url: str, table: str, columns: list[str] | None = None,
                 options: Mapping[str, str] | None = None, batch_size: int = 10000) -> None:
    """Append rows (optionally only ``columns``, in that order) to an existing table."""
    out = df.select(*columns) if columns else df
    (out.write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**dict(options or {})).save())


def read_table(spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A database table as a DataFrame; filters on it are pushed into the query sent to the database.

    With ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries that run in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.options(**dict(options or {})).load()


def read_query(spark: SparkSession, url: str, query: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """The result of a query run by the database."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**dict(options or {})).load()
