"""Word splitting shared by the text operators, and intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.session import run_folder

# Keeps 0-9, a-z and every byte of a non-ASCII character, lower-cases A-Z, and turns all other ASCII into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))

BATCH_ROWS = 2_000


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.

    A missing text has no words.
    """
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with its session set to hand Python workers at most ``BATCH_ROWS`` rows at a time.

    Texts are long, and both sides hold whole batches of them in memory.
    """
    conf, key = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= BATCH_ROWS:
        conf.set(key, str(BATCH_ROWS))
    return docs


def set_apart(docs: DataFrame, *read: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but those ``read`` under names that no operator uses, and the way back.

    So columns of any name pass through a step that adds its own.
    """
    names = {c: c if c in read else f"kept column {i}" for i, c in enumerate(docs.columns)}
    return (docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]),
            lambda df: df.select(*[F.col(f"`{n}`").alias(c) for c, n in names.items()]))


def free_batches() -> None:
    """Give the memory of column batches that a Python worker has finished back to the system."""
    pa.default_memory_pool().release_unused()


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's checkpoint folder and read back.

    Later steps then read a small table instead of repeating the work behind it,
    lost executors do not lose it, and the planner knows its size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
