"""Text helpers shared by the corpus operators.

A word is a run of characters other than the ASCII white space characters
(space, tab to carriage return). ``bytes.split()`` splits on exactly these.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Texts without other letters take the fast built-in."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
             .otherwise(F.translate(text, UPPER, LOWER)))


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    work_dir(df.sparkSession)  # makes sure that the folder is set
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Like ``saved``, as compressed Parquet, for results as large as the
    texts. The files stay, as the caller may read them at any time."""
    path = work_dir(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_kept(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs``, with all their columns, that (doc_id, kept) keeps."""
    kept = verdicts.where("kept").select("doc_id")
    return docs.join(kept, docs[id_col].eqNullSafe(kept["doc_id"]), "left_semi")


def text_groups(texts: Iterable[str | None], most_chars: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (null as empty) with the place of their first, in
    groups of about ``most_chars``, which bounds the memory of array work."""
    first, group, chars = 0, [], 0
    for i, text in enumerate(texts):
        group.append(text or "")
        chars += len(group[-1])
        if chars >= most_chars:
            yield first, group
            first, group, chars = i + 1, [], 0
    if group:
        yield first, group


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that the calling operator wrote itself
    and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
