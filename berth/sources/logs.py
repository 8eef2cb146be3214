"""Append-only tables that a re-run or a restart never writes twice.

An append first removes the rows whose key is already in the table (a
left anti join on the key), then appends the rest.  In a partitioned table
only the partitions being appended to are read: their values go into the
scan as literals, as an anti join alone prunes nothing.  Spark's file commit protocol makes each append all or
nothing, so a job stopped half-way leaves the table as it was and a re-run
adds exactly what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def partitions_of(table: DataFrame, rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """The part of ``table`` in the partitions that ``rows`` fall into; few values, such as days."""
    touched = rows.select(*partition_by).distinct().collect()
    for column in partition_by:
        values = {row[column] for row in touched}
        known = F.col(column).isin(sorted(values - {None}))
        table = table.filter(known | F.col(column).isNull() if None in values else known)
    return table


def append_once(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                partition_by: list[str] | None = None) -> DataFrame:
    """Append ``rows`` whose ``keys`` are not yet in the table at ``path``; return the table."""
    existing = read_if_exists(spark, path, rows.schema)
    fresh = rows
    if existing is not None:
        match = keys + [c for c in (partition_by or []) if c not in keys]
        if partition_by:
            existing = partitions_of(existing, rows, partition_by)
        written = existing.select(*[F.col(c).alias(f"_{c}") for c in match])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in match]
        fresh = rows.join(written, same, "left_anti")
    if partition_by:
        # Range-partition on the partition column so each task writes a
        # contiguous run of partitions: few files, balanced tasks.
        fresh = fresh.repartitionByRange(*partition_by, *keys)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
