"""Headered CSV in and out, keeping free text intact.

Free-text review fields hold commas, doubled quotes, ``\\n`` and ``\\r\\n``
line breaks and edge white space. Writing quotes such values and escapes a
quote by doubling it; reading uses the same quote and escape characters with
multi-line records, and white space is never trimmed. Null is an empty
unquoted field and an empty string is ``""``, so both survive a round trip.

Multi-line CSV files cannot be split between tasks, so a large export should
arrive as many files; the typed Parquet copy written by ``ingest_raw_csv``
is what later jobs read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .outputs import guarded_write
from .schemas import RAW_SCHEMAS, RAW_TABLES
from .tables import conform

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": TIME_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read headered CSV with a declared schema (no inference).

    An empty unquoted field is null. ``null_tokens`` names more text that
    means "missing" (``"NA"``, ``"NaN"``): the file is then read as text,
    those tokens become null, and values are conformed to the declared types."""
    reader = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false")
    if not null_tokens:
        return reader.option("mode", "FAILFAST").schema(schema).csv(path)
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    return conform(reader.option("mode", "FAILFAST").schema(as_text).csv(path), schema,
                   null_tokens)


def write_csv(df: DataFrame, path: str) -> int:
    """Write headered CSV without a row-number column, replacing earlier output.

    Returns the number of rows written, counted while writing."""
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    guarded_write(df.sparkSession, path,
                  lambda: out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path))
    return int(obs.get["rows"])


def ingest_raw_csv(spark: SparkSession, csv_dir: str, out_dir: str,
                   tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Read each raw table's CSV export with its declared schema and store it
    as a typed Parquet table; returns rows read and column count per table.

    ``csv_dir/<table>`` holds one table's CSV file(s); ``out_dir/<table>``
    receives the typed copy, replacing an earlier one. Rows are counted
    while writing, so each export is read once."""
    results = []
    for t in tables:
        df = read_csv(spark, os.path.join(csv_dir, t), RAW_SCHEMAS[t])
        obs = Observation()
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        path = os.path.join(out_dir, t)
        guarded_write(spark, path, lambda: out.write.mode("overwrite").parquet(path))
        results.append((t, int(obs.get["rows"]), len(df.columns)))
    return spark.createDataFrame(results, "table_name string, rows_read long, column_count int")
