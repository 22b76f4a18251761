"""Reading curated tables from, and bulk-writing them to, a relational database over JDBC.

Reads are split into parallel range queries on a numeric or date column, so
no single task pulls a whole table; writes go out in batches from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: str | int | None = None,
               upper: str | int | None = None, partitions: int = 1) -> DataFrame:
    """Rows of ``table``; with a partition column, ``partitions`` range queries between lower and upper."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                mode: str = "append", batch_size: int = 10_000, truncate: bool = False) -> None:
    """Bulk-insert ``df`` into ``table`` in batches of ``batch_size`` rows per task."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", str(truncate).lower()))
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
