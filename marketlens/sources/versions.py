"""Parquet tables that change as a whole: a reader sees the last finished version or the next.

``<table>/data`` holds the data files and ``<table>/versions/<number>`` the list of files that
make up a version.  A change writes its new files first and their list last, so that a job
which stops midway leaves the table as it was.  Files that a version no longer names stay in
place for readers that still use them; remove them by age.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _versions(spark: SparkSession, table_dir: str, finished: bool) -> list[int]:
    """The numbers of a table's versions, or also of those whose list was never finished."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/versions/*" + "/_SUCCESS" * finished)
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    paths = [status.getPath() for status in found]
    return [int((path.getParent() if finished else path).getName()) for path in paths]


def current_files(spark: SparkSession, table_dir: str) -> list[str]:
    """The data files of the newest version; none before the first."""
    versions = _versions(spark, table_dir, finished=True)
    if not versions:
        return []
    return [r["value"] for r in spark.read.text(f"{table_dir}/versions/{max(versions)}").collect()]


def partition_value(file: str, column: str) -> str | None:
    """The value of a partition column in a data file's path."""
    found = re.search(f"/{column}=([^/]*)/", file)
    return found and unquote(found[1])


def read_files(spark: SparkSession, table_dir: str, schema: StructType, files: list[str]) -> DataFrame:
    """The rows of some of a table's files."""
    if not files:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{table_dir}/data").parquet(*files)
            .select(*schema.fieldNames()))


def read_current(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The rows of the newest version."""
    return read_files(spark, table_dir, schema, current_files(spark, table_dir))


def replace_rows(rows: DataFrame, table_dir: str, *partition_cols: str,
                 replaced: Callable[[str], bool] = lambda file: True, gathered: bool = False) -> None:
    """Make a new version in which ``rows`` stand in for the files that ``replaced`` names (all by default).

    One job at a time may change a table.  ``rows`` may be computed from the files they replace.  Each
    partition is gathered into few files; Spark splits one too large for a task.  ``gathered`` says that
    the rows of a partition lie in few tasks already, so that they are not moved again.
    """
    spark = rows.sparkSession
    number = max(_versions(spark, table_dir, finished=False), default=0) + 1
    kept = [f for f in current_files(spark, table_dir) if not replaced(f)]
    data = f"{table_dir}/data/change={uuid.uuid4().hex}"
    laid_out = rows if gathered else rows.hint("rebalance", *map(F.col, partition_cols))
    laid_out.write.partitionBy(*partition_cols).parquet(data)
    written = spark.read.schema(rows.schema).parquet(data).inputFiles()
    files = kept + [unquote(f) for f in written]
    (spark.createDataFrame([(f,) for f in files], "value string").coalesce(1)
     .write.text(f"{table_dir}/versions/{number}"))


def append_rows(rows: DataFrame, table_dir: str, *partition_cols: str) -> None:
    """Make a new version that has ``rows`` too."""
    replace_rows(rows, table_dir, *partition_cols, replaced=lambda file: False)
