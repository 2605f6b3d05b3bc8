"""External relational databases as sources and sinks, through Spark's JDBC data source.

Reads are split into parallel range partitions on a numeric, date or timestamp column, so each
executor pulls its own slice of the table; filters and column selections on the result are
pushed into the database query. Writes append in parallel, one connection per partition,
in batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcTarget:
    """Connection settings of one database: a JDBC URL plus driver options (user, password,
    driver class, ...). Credentials come from the caller, never from this library."""

    url: str
    options: dict[str, str] = field(default_factory=dict)


def read_partitioned(
    spark: SparkSession,
    target: JdbcTarget,
    table: str,
    partition_column: str,
    num_partitions: int,
    lower_bound=None,
    upper_bound=None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a database table in `num_partitions` parallel range slices of `partition_column`.

    When the bounds are not given they are read from the table first (one small min/max
    query pushed to the database). Rows outside the bounds still land in the first or last
    slice, so nothing is lost.
    """
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.format("jdbc")
            .option("url", target.url)
            .options(**target.options)
            .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
            .load()
            .first()
        )
        lower_bound = bounds["lo"] if lower_bound is None else lower_bound
        upper_bound = bounds["hi"] if upper_bound is None else upper_bound
    if lower_bound is None:  # empty table: a single slice
        num_partitions, lower_bound, upper_bound = 1, 0, 1
    return (
        spark.read.format("jdbc")
        .option("url", target.url)
        .options(**target.options)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", num_partitions)
        .option("fetchsize", fetch_size)
        .load()
    )


def read_layer_tables(
    spark: SparkSession,
    target: JdbcTarget,
    tables: dict[str, str],
    partition_column: str = "_batch",
    num_partitions: int = 64,
) -> dict[str, DataFrame]:
    """Read several tables of a database (name -> table), each split on `partition_column`."""
    return {
        name: read_partitioned(spark, target, table, partition_column, num_partitions)
        for name, table in tables.items()
    }


def append(
    df: DataFrame,
    target: JdbcTarget,
    table: str,
    batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Append rows to a database table (created from the DataFrame's schema if absent).

    Each partition writes through its own connection; `max_connections` caps the parallelism
    the database sees by coalescing partitions first, without a shuffle.
    """
    out = df.coalesce(max_connections) if max_connections else df
    (
        out.write.format("jdbc")
        .option("url", target.url)
        .options(**target.options)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .mode("append")
        .save()
    )


def append_new_batches(df: DataFrame, target: JdbcTarget, table: str, batch_column: str = "_batch") -> None:
    """Append only the batches the database table does not hold yet, so a replay adds nothing.

    The landed batch numbers are read with a DISTINCT query pushed to the database; they are
    one value per landing run, so broadcasting them is bounded by the run count.
    """
    spark = df.sparkSession
    landed = (
        spark.read.format("jdbc")
        .option("url", target.url)
        .options(**target.options)
        .option("query", f"SELECT DISTINCT {batch_column} FROM {table}")
        .load()
    )
    append(df.join(F.broadcast(landed), batch_column, "left_anti"), target, table)
