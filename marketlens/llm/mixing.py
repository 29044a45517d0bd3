"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are put in an order given by a hash and cut into blocks.  How often a source
is read follows from its target: whole passes, then a part of one that ends inside a
block.  The blocks so drawn are numbered through, and a tree splits every source's count of
blocks exactly between the output shards: each node deals its blocks to its two halves by a
multivariate hypergeometric draw, as if all blocks were shuffled together.  A shard finds its own
blocks by walking down the tree, so no list of blocks passes through one machine.
Within a shard the order is that of another hash.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import map_arrow, read_documents, saved, word_count

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Words in a block, and blocks in a shard, on average.
BLOCK_WORDS, SHARD_BLOCKS = 1 << 20, 16
SEED = 20


def target_sizes(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                 most_repeats: int = MOST_REPEATS) -> dict[str | None, Fraction]:
    """What each source contributes of the sum of all sizes.

    Sources in the order of their code points, null last, weigh ``weights``, repeating.  A source
    gives at most ``most_repeats`` times its size; the others share what it cannot give by
    their weights, until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, Fraction] = {}
    left, open_sources = Fraction(sum(sizes.values())), names
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] > most_repeats * sizes[s]]
        for s in full or open_sources:
            targets[s] = Fraction(most_repeats * sizes[s]) if full else share * weight[s]
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def shard_blocks(counts: np.ndarray, shards: int, shard: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """``first, number``: which of each source's numbered blocks the splitting tree gives to a shard."""
    low, high = 0, shards
    first, counts = np.zeros_like(counts), counts.copy()
    while high - low > 1:
        middle = (low + high) // 2
        draws = int(counts.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, draws, method="marginals")
        if shard < middle:
            counts, high = left, middle
        else:
            first, counts, low = first + left, counts - left, middle
    return first, counts


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """``doc_id, source, size``: one row per id, the size in words.  Rows that repeat an id are one
    document, under the first of their sources."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       word_count(F.col(text_col)).alias("size")).groupBy("doc_id").agg(
        F.min("source").alias("source"), F.sum("size").alias("size"))


def _fill_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Of the block in which a source's last pass ends, the documents that fit, in order, and
    one more if that comes nearer to the target."""
    rows = rows.sort_values(["rank", "doc_id"])
    left, taken = rows["part_left"].iloc[0], []
    for size in rows["size"]:
        taken.append(size <= left)
        left -= size if taken[-1] else 0
    over = (rows["size"] - left).abs().where(~np.array(taken))
    if over.min() < left:
        taken[int(np.nanargmin(over))] = True
    return rows.loc[taken, ["doc_id"]]


def draw_mixture(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                 block_words: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """From the rows of ``document_sizes``: the draws, ``doc_id, shard, place``, one row for each time a
    document is taken, and the sources, ``source, source_size, target``.

    A document is never taken more than ``most_repeats`` times.  Each source's words come as near to
    its target as the documents of its last block allow.  Documents without
    words are taken in whole passes only.  The same rows and ``seed`` give the same draws.  One row
    per source passes through the driver.
    """
    spark = sizes.sparkSession
    totals = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = target_sizes(totals, weights, most_repeats)
    names = list(targets)
    passes = {s: int(targets[s] / totals[s]) if totals[s] else 0 for s in names}
    rest = {s: int(targets[s] - passes[s] * totals[s]) for s in names}
    sources = spark.createDataFrame(
        [(i, s, totals[s], float(targets[s]), passes[s], rest[s], -(-totals[s] // block_words) or 1)
         for i, s in enumerate(names)],
        "number int, source string, source_size long, target double, passes int, rest long, blocks long")

    span = 1 << 32
    ranked = (sizes.join(sources, F.equal_null(sizes.source, sources.source)).drop("source")
              .withColumn("rank", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(span)))
              .withColumn("block", F.floor(F.col("rank") * F.col("blocks") / span)))
    ranked = saved(ranked.select("doc_id", "size", "number", "passes", "rest", "blocks", "rank", "block"))

    # The last, partial pass reads whole blocks as long as they fit, then a part of the next one.
    blocks = {}
    for r in (ranked.groupBy("number", "rest", "block").agg(F.sum("size").alias("words"))
              .selectExpr("number", "block", "rest - sum(words) OVER (PARTITION BY number ORDER BY block) AS over", "words")
              .filter("over < 0").groupBy("number").agg(F.min(F.struct("block", (F.col("over") + F.col("words")).alias("part")))
                                                        .alias("cut")).collect()):
        blocks[r["number"]] = (r["cut"]["block"], r["cut"]["part"])
    cuts = spark.createDataFrame([(i, *blocks.get(i, (0, 0))) for i in range(len(names))],
                                 "cut_number int, cut_block long, part_left long")
    ranked = ranked.join(cuts, ranked.number == cuts.cut_number)
    partial = (ranked.filter("block = cut_block AND size > 0").select("number", "doc_id", "size", "rank", "part_left")
               .groupBy("number").applyInPandas(_fill_block, "doc_id long").withColumnRenamed("doc_id", "fits"))
    in_part = (F.col("size") > 0) & ((F.col("block") < F.col("cut_block")) | F.col("fitting"))
    reads = F.col("passes") + F.when(in_part, 1).otherwise(0)
    taken = (ranked.join(partial.withColumn("fitting", F.lit(True)), F.equal_null("doc_id", "fits"), "left")
             .withColumn("reads", reads).filter("reads > 0")
             .select("doc_id", "number", F.explode(F.sequence(F.lit(0), F.col("reads") - 1)).alias("pass"), "blocks", "block")
             .select("doc_id", "number", "pass", (F.col("pass") * F.col("blocks") + F.col("block")).alias("drawn")))

    counts = np.array([passes[s] * (-(-totals[s] // block_words) or 1) + blocks.get(i, (0, 0))[0] + 1
                       for i, s in enumerate(names)], np.int64)
    shards = int(counts.sum()) // SHARD_BLOCKS + 1

    def owned(batch):
        for shard in batch["id"].to_pylist():
            first, number = shard_blocks(counts, shards, shard, seed)
            source = np.repeat(np.arange(len(counts)), number)
            drawn = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + first[source]
            yield pa.RecordBatch.from_pydict({"shard": np.full(len(source), shard), "owner": source, "block_drawn": drawn})

    owners = map_arrow(spark.range(shards), owned, "shard long, owner long, block_drawn long")
    draws = taken.join(owners, (taken.number == owners.owner) & (taken.drawn == owners.block_drawn)).select(
        "doc_id", "shard", F.xxhash64("doc_id", "pass", F.lit(seed + 1)).alias("place"))
    return draws, sources.select("source", "source_size", "target")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture takes it, shard by shard in mixed order."""
    draws, _ = draw_mixture(document_sizes(docs, id_col, text_col, source_col), weights)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("key"))
    mixed = rows.join(draws, F.equal_null("key", "doc_id"))
    return mixed.repartition("shard").sortWithinPartitions("shard", "place").select("row.*")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its size, its source's size and target, and how many words of it the mixture takes."""
    sizes = saved(document_sizes(read_documents(spark, tables_dir)))
    draws, sources = draw_mixture(sizes)
    times = draws.groupBy("doc_id").count().withColumnRenamed("doc_id", "drawn")
    return (sizes.join(sources, F.equal_null(sizes.source, sources.source)).drop("source")
            .join(times, F.equal_null("doc_id", "drawn"), "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.coalesce("count", F.lit(0))).alias("taken")))
