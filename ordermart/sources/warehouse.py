"""Warehouse sinks: idempotent appends and published model tables.

Appends are keyed by a load id. Each table stores its loads as
``load_id=<id>`` partitions and a load writes with dynamic partition
overwrite. Every run is a new load and appends, whatever its files are
called. Only a load that was stopped part-way keeps its id: started again, it
replaces its own partitions and finishes, so no row is doubled or lost. A
running load renews its record all the time, which tells it from a stopped
one, so loads of the same source may also run side by side.

Published model tables are replaced as a whole. Facts are stored by purchase
date so date-range queries prune files; they are range-partitioned on
(date, order id) before writing, which splits a busy day over several tasks
instead of sending it to one.
"""

from __future__ import annotations

import hashlib
import os
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .outputs import Folder, guarded_write

LOAD_COLUMN = "load_id"
LOADS = "_loads"  # records of the attempts at loads and of finished ones


RENEWED = 5.0  # seconds between renewals of a running load's record
PATIENCE = 6  # a record not renewed for so many times that long belongs to a stopped load


def _stopped_load(loads: Folder, prefix: str) -> tuple[str, int] | None:
    """An unfinished load of the source that nobody runs, and its attempts so far."""
    names = set(loads.names())
    attempts: dict[str, int] = {}
    for name in names:
        load, _, attempt = name.rpartition(".")
        if load.startswith(prefix) and attempt.isdigit() and f"{load}.finished" not in names:
            attempts[load] = max(attempts.get(load, 0), int(attempt))
    for load, n in sorted(attempts.items()):
        if f"{load}.{n}.stopped" in names:
            return load, n
    # The others may be running: their records are compared over a while.
    seen = {load: loads.changed(f"{load}.{n}") for load, n in sorted(attempts.items())}
    if seen:
        time.sleep(RENEWED * PATIENCE)
    for load, changed in seen.items():
        if loads.changed(f"{load}.{attempts[load]}") == changed and not loads.has(f"{load}.finished"):
            return load, attempts[load]
    return None


@contextmanager
def running_load(spark: SparkSession, warehouse_dir: str, source: str) -> Iterator[str]:
    """Id for loading ``source`` in this block: that of a stopped load of the
    same source, which is finished, or else a new one."""
    loads = Folder(spark, f"{warehouse_dir.rstrip('/')}/{LOADS}")
    prefix = hashlib.sha256(source.encode()).hexdigest()[:12]
    load, attempt = _stopped_load(loads, prefix) or (f"{prefix}-{uuid.uuid4().hex}", 0)
    record = f"{load}.{attempt + 1}"
    loads.write(record, "")  # fails for the second of two runs that take over the same load
    done = threading.Event()

    def renew() -> None:
        while not done.wait(RENEWED):
            loads.add(record)

    renewing = threading.Thread(target=renew, daemon=True)
    renewing.start()
    ending = f"{record}.stopped"
    try:
        yield load
        ending = f"{load}.finished"
    finally:
        done.set()
        renewing.join()
        loads.add(ending)


def append_load(df: DataFrame, path: str, load_id: str) -> int:
    """Append ``df`` to the table at ``path`` as load ``load_id``; re-running
    the same load replaces it. Returns the rows written."""
    obs = Observation()
    out = df.withColumn(LOAD_COLUMN, F.lit(load_id)).observe(obs, F.count(F.lit(1)).alias("rows"))
    guarded_write(df.sparkSession, path,
                  lambda: out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                             .partitionBy(LOAD_COLUMN).parquet(path))
    return int(obs.get["rows"])


def append_tables(spark: SparkSession, tables: dict[str, DataFrame], warehouse_dir: str,
                  source: str, load_id: str | None = None) -> DataFrame:
    """Append every table as one load of ``source``; returns rows loaded per table.

    Without a ``load_id``, a stopped load of the source is finished and
    anything else is a new load."""
    with nullcontext(load_id) if load_id else running_load(spark, warehouse_dir, source) as load:
        rows = [(name, append_load(df, os.path.join(warehouse_dir, name), load))
                for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows_loaded long")


def replace_table(df: DataFrame, path: str, date_col: str | None = None,
                  key_col: str | None = None, partitions: int | None = None) -> int:
    """Write ``df`` to ``path``, replacing any earlier version; returns its rows.

    Files are compressed with zstd: most of a fact is ids of random characters,
    which snappy stores at full length."""
    obs = Observation()
    if date_col:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # count after the range sampling pass, so the rows are counted once
        out = df.repartitionByRange(n, date_col, *([key_col] if key_col else []))
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = out.write.mode("overwrite").partitionBy(date_col)
    else:
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = out.write.mode("overwrite")
    guarded_write(df.sparkSession, path, lambda: writer.option("compression", "zstd").parquet(path))
    return int(obs.get["rows"])
