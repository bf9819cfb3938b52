"""Continuous cleaning of arriving order files.

Raw order files land in a folder in any order; a Structured Streaming query
cleans each new file and appends the rows to the clean order table. The
cleaning is row-level, so no state is kept and no row is dropped for
lateness: a row that arrives months after its purchase is cleaned like any
other. The file sink commits each micro-batch through its own log and the
checkpoint records which files were read, so a query stopped at any point
and started again neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean_orders
from ..sources.schemas import RAW_SCHEMAS, clean_schema


def clean_order_stream(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming DataFrame of cleaned order rows arriving in ``landing_dir``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["order_headers"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return clean_orders(reader.parquet(landing_dir))


def run_order_cleaning(spark: SparkSession, landing_dir: str, table_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       until_caught_up: bool = True):
    """Start (or resume) the cleaning stream into the Parquet table ``table_dir``.

    With ``until_caught_up`` the query processes every file present and
    stops (a scheduled run); otherwise it keeps running and the caller
    manages the returned query."""
    writer = (clean_order_stream(spark, landing_dir, max_files_per_trigger)
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    if until_caught_up:
        query = writer.trigger(availableNow=True).start(table_dir)
        query.awaitTermination()
        return query
    return writer.start(table_dir)


def read_clean_order_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean order table written by the stream (only committed files)."""
    return spark.read.schema(clean_schema("order_headers")).parquet(table_dir)
