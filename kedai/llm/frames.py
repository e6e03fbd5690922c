"""Small helpers that several operators share."""

from __future__ import annotations

import atexit
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.session import run_dir

#: Separators of words in Java's regular expressions.
GAP = "[\\x20\\x09-\\x0D]+"


class Scratch:
    """Tables that one run keeps in the shared folder, so that a lost executor costs no recomputation.

    ``keep`` writes a frame there once and reads it back: its lineage ends, and
    the planner knows its true size.  Leaving the ``with`` block deletes what the
    block kept, except frames kept with ``result=True``: callers still read them,
    so they go when the process ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.made, self.count = spark, run_dir(spark, job), [], 0
        self.hadoop = spark._jsc.hadoopConfiguration()

    def __enter__(self) -> Scratch:
        return self

    def keep(self, df: DataFrame, result: bool = False) -> DataFrame:
        path = f"{self.root}/{self.count}"
        self.count += 1
        df.write.parquet(path)
        if result:
            atexit.register(self._delete, path)
        else:
            self.made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _delete(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(self.hadoop).delete(path, True)

    def __exit__(self, *error: object) -> None:
        for name in self.made:
            self._delete(name)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


@contextmanager
def few_rows(spark: SparkSession, most: int = 1000) -> Iterator[None]:
    """In jobs that run within the block, Python workers get ``most`` rows at a time.

    Whole texts in batches of the usual 10,000 rows take much memory on both sides.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(most, int(before)) if int(before) > 0 else most)
    try:
        yield
    finally:
        spark.conf.set(name, before)
