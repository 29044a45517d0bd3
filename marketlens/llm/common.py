"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
#: ``bytes.split()`` separates at exactly these bytes too.
BREAKS = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written once to the shared checkpoint folder, so that later
    steps neither compute them again nor depend on an executor that may go."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\x09-\\x0D]+")), F.lit(0)).cast("long")


def map_arrow(df: DataFrame, batch_function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """Apply a generator over record batches; each task holds one batch at a time."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from batch_function(batch)
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, sizes: list[int], most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose sizes add up to about ``most`` at the most;
    a single larger row stands alone."""
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)
