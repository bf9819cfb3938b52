"""Reading the raw tables.

Each raw table is one Parquet dataset named after the table inside a source
folder. ``read_raw`` returns the declared columns in their declared types: a
missing column or a value that doesn't fit fails the job, further columns are
left out. ``read_stored`` returns a table as it is, for profiling.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import RAW_SCHEMAS


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table, conformed to its declared column order and types."""
    schema = RAW_SCHEMAS[table]
    df = spark.read.parquet(table_path(source_dir, table))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_stored(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table with its columns and types as stored."""
    return spark.read.parquet(table_path(source_dir, table))


def conform(df: DataFrame, schema: T.StructType, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Conform a table to declared columns, order and types.

    Text equal to one of ``null_tokens`` (for example ``"NA"``) becomes null
    first; values that do not fit the declared type become null instead of
    failing the job. Missing columns are an error."""
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if null_tokens:
            c = F.when(c.cast("string").isin(list(null_tokens)), F.lit(None)).otherwise(c)
        out.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*out)
