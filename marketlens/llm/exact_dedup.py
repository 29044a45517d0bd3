"""Exact de-duplication by progressive refinement.

Texts are equal when they are equal after every white-space character is deleted.
Groups are refined in three steps, each on the survivors of the one before: equal
length, equal hash of the first characters, equal SHA-256 of the whole.  Only small
rows (an id and a few numbers) are ever shuffled, never a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import BREAKS, read_documents, saved


def without_breaks(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for char in BREAKS:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys occur on more than one row.  The counts are saved first, so
    that the join reads two plain sides and Spark can split a hot key."""
    repeated = saved(rows.groupBy(*keys).count().filter("count > 1").drop("count"))
    return rows.join(repeated, keys, "left_semi")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 128, hash_every_text: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most characters before white space is deleted is
    kept, then the one with the smallest id; a null id comes last.  A null text equals an empty one.
    Equal texts of one id and one length share one decision.  ``text_sha256`` is the hash of the text without white
    space; where no other text has the same length and start it is null, because such a
    text is not read in full, unless ``hash_every_text`` asks for it.
    Other columns of ``docs`` are not read.
    """
    bare = without_breaks(F.col(text_col))
    whole = F.sha2(bare, 256).alias("text_sha256")
    columns = [F.col(id_col).alias("doc_id"), F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
               F.length(bare).alias("bare_chars"), F.xxhash64(F.left(bare, F.lit(prefix_chars))).alias("start_hash")]
    facts = saved(docs.select(*columns, *[whole] * hash_every_text))
    survivors = _shared(_shared(facts, ["bare_chars"]), ["bare_chars", "start_hash"])
    if not hash_every_text:
        # Rows of one length and start all survive or none does, so each comes from one side only.
        starts = saved(survivors.select("bare_chars", "start_hash").distinct())
        texts = docs.select(*columns, F.col(text_col).alias("text")).join(starts, ["bare_chars", "start_hash"], "left_semi")
        survivors = saved(texts.select("doc_id", "chars", F.sha2(without_breaks(F.col("text")), 256).alias("text_sha256")))
        others = facts.join(starts, ["bare_chars", "start_hash"], "left_anti")
        facts = survivors.unionByName(others.select("doc_id", "chars", F.lit(None).cast("string").alias("text_sha256")))

    first = F.struct((-F.col("chars")).alias("fewer"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    groups = saved(survivors.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.min(first).alias("best"))
                   .filter("group_size > 1").select("text_sha256", "group_size", "best"))
    single = F.col("best").isNull()
    return facts.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (single | first.eqNullSafe(F.col("best"))).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place, and its text's hash."""
    return duplicate_groups(read_documents(spark, tables_dir), hash_every_text=True)
