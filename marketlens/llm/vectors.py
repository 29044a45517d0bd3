"""Exact top-k inner products by the three-phase uniform threshold algorithm.

Vectors are cut into segments, and a segment of a block of vectors is a node that knows only its
own part of each score.  For each query:

1. every node names its best entries; the k-th best score among these is a safe cutoff;
2. a vector that reaches the cutoff reaches an equal share of it in some segment, counted from the lowest
   part there, so every node sends the entries above that share and no others;
3. of these, those whose known parts leave the cutoff within reach are scored exactly.

Equal vectors have equal scores, so only the k + 1 smallest ids of each can be among the best.

Vectors with components too large for exact sums in a double are scored apart, in whole numbers of any size.
"""

from __future__ import annotations

import math
from decimal import Decimal
from heapq import nlargest
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import map_arrow, read_documents, saved

SEGMENTS = 2
#: Vectors in a block of candidates and of queries, and blocks of candidates in a part.
BLOCK_ROWS, PART_BLOCKS = 2048, 4
#: Entries that a node names, as a multiple of k: more make a higher cutoff.
NAMED = 4
#: Scaled components stay below this size, so that sums of products are exact in a double.
LARGEST = 1 << 20
#: Vectors in a block where some have larger components.
LARGE_ROWS = 256
NODE = "segment int, part int, ids binary, values binary"


def scaled(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``id, vector, large``: components as ``floor(scale * x)``, in ``vector``, or as decimal digits in
    ``large`` where one has a size of ``LARGEST`` or more; the other column is null.  Left out are rows without
    an id, null vectors and those with a component that is null or not finite."""
    def digits(batch):
        whole = [[str(math.floor(x * scale) if math.isfinite(x * scale) else int(x) * scale) for x in vector]
                 for vector in batch["vector"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.nulls(len(whole), pa.list_(pa.int64())),
                                          pa.array(whole, pa.list_(pa.string()))], ["id", "vector", "large"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))))
    fits = F.forall("vector", lambda x: F.abs(x * scale) < LARGEST)
    return rows.filter(fits).select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"),
                                    F.lit(None).cast("array<string>").alias("large")).unionByName(
        map_arrow(rows.filter(~fits), digits, "id long, vector array<long>, large array<string>"))


def _nodes(vectors: DataFrame, width: int, segments: int, parts: int, extra: str | None = None) -> DataFrame:
    """Vectors packed by block and segment.  Shorter ones count as filled up with zeros.  With ``extra``, an
    array column with one number per segment, these follow the values of each vector."""
    bounds = np.linspace(0, width, segments + 1).astype(int)

    def packed(batch):
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            ids = rows["id"].to_numpy()
            values = np.zeros((len(ids), width))
            for i, vector in enumerate(rows["vector"].to_pylist()):
                values[i, :len(vector)] = vector
            more = np.array(rows[extra].to_pylist()) if extra else np.empty((len(ids), 0))
            for s in range(segments):
                own = np.hstack([values[:, bounds[s]:bounds[s + 1]], more[:, s:s + 1]])
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([s], pa.int32()), "part": pa.array([int(ids[0]) % parts], pa.int32()),
                    "ids": [ids.tobytes()], "values": [own.tobytes()]})
    return map_arrow(vectors.select("id", "vector", *([extra] if extra else [])), packed, NODE)


def _meetings(candidates: DataFrame, queries: DataFrame, parts: int) -> DataFrame:
    """Every block of candidates beside every block of queries, segment by segment and dealt by parts."""
    queries = queries.drop("part").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return candidates.join(queries.withColumnsRenamed({"ids": "query_ids", "values": "query_values"}), ["segment", "part"])


def _parts(batch: pa.RecordBatch, extra: int = 0):
    for segment, *packed in zip(*(batch[c].to_pylist() for c in ("segment", "ids", "values", "query_ids", "query_values"))):
        ids, query_ids = np.frombuffer(packed[0], np.int64), np.frombuffer(packed[2], np.int64)
        values = np.frombuffer(packed[1]).reshape(len(ids), -1)
        query_values = np.frombuffer(packed[3]).reshape(len(query_ids), -1)
        scores = query_values[:, :query_values.shape[1] - extra] @ values.T
        yield segment, ids, query_ids, query_values, scores, query_ids[:, None] == ids


def _entries(segment: int, query_ids: np.ndarray, ids: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"segment": pa.array(np.full(len(ids), segment), pa.int32()),
                                       "query_id": query_ids, "id": ids, "part_score": parts})


def _best(rows: DataFrame, by: list[str], order: list[Column], k: int) -> DataFrame:
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("place") <= k)


def _large_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, id, score``: the ``k`` best vectors of each block for each query, scores as decimal digits."""
    def packed(batch):
        for start in range(0, batch.num_rows, LARGE_ROWS):
            rows = batch.slice(start, LARGE_ROWS)
            yield pa.RecordBatch.from_pydict({"ids": pa.array([rows["id"].to_pylist()], pa.list_(pa.int64())),
                                              "digits": pa.array([rows["digits"].to_pylist()], pa.list_(pa.list_(pa.string())))})

    def blocks(rows):
        digits = F.coalesce("large", F.col("vector").cast("array<string>"))
        return map_arrow(rows.select("id", digits.alias("digits")), packed, "ids array<long>, digits array<array<string>>")

    parts = vectors.count() // (LARGE_ROWS * PART_BLOCKS) + 1

    def scored(batch):
        for ids, digits, query_ids, asked in zip(*(batch[c].to_pylist() for c in ("ids", "digits", "query_ids", "asked"))):
            values = [list(map(int, x)) for x in digits]
            found = []
            for query_id, query in zip(query_ids, asked):
                query = list(map(int, query))
                best = nlargest(k, ((sum(map(mul, query, x)), -i) for i, x in zip(ids, values) if i != query_id))
                found += [(query_id, -i, str(score)) for score, i in best]
            yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in found], kind) for n, kind in enumerate(
                (pa.int64(), pa.int64(), pa.string()))], ["query_id", "id", "score"])

    asking = (blocks(queries).withColumnsRenamed({"ids": "query_ids", "digits": "asked"})
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    asked = blocks(vectors).withColumn("part", (F.element_at("ids", 1) % parts + parts).cast("int") % parts)
    return map_arrow(asked.join(asking, "part"), scored, "query_id long, id long, score string")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, segments: int = SEGMENTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors of greatest inner product, or all
    if there are fewer, ties to the smaller id; never the query's own row.

    Both inputs have the columns of ``scaled``, with unique ids.  Queries meet all
    vectors block by block, so time grows with the product of their numbers.  Ranks are exact for
    components of any size; a score of more than 38 digits, which no column of numbers holds, is null.
    """
    vectors, queries = saved(vectors), saved(queries)
    usual, usual_queries = (x.filter("large is null").drop("large") for x in (vectors, queries))
    large, large_queries = (x.filter("large is not null") for x in (vectors, queries))
    best = _nearest_usual(usual, usual_queries, k, segments)
    if large.isEmpty() and large_queries.isEmpty():
        return best.withColumn("score", F.col("score").cast("decimal(38,0)"))

    def ranked(rows: pa.Table) -> pa.Table:
        found = sorted((-int(score), i) for score, i in zip(rows["score"].to_pylist(), rows["id"].to_pylist()))[:k]
        return pa.table({"query_id": rows["query_id"][:len(found)], "rank": pa.array(range(1, len(found) + 1), pa.int32()),
                         "vec_id": pa.array([i for _, i in found], pa.int64()),
                         "score": pa.array([Decimal(-x) if abs(x) < 10 ** 38 else None for x, _ in found], pa.decimal128(38, 0))})

    return (best.select("query_id", F.col("vec_id").alias("id"), F.col("score").cast("string").alias("score"))
            .unionByName(_large_scores(large, queries, k))
            .unionByName(_large_scores(vectors.filter("large is null"), large_queries, k))
            .groupBy("query_id").applyInArrow(ranked, "query_id long, rank int, vec_id long, score decimal(38,0)"))


def _nearest_usual(vectors: DataFrame, queries: DataFrame, k: int, segments: int) -> DataFrame:
    """``nearest`` for vectors whose components are all below ``LARGEST``."""
    candidates = saved(_best(vectors, ["vector"], [F.col("id")], k + 1).drop("place"))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    parts = candidates.count() // (BLOCK_ROWS * PART_BLOCKS) + 1
    nodes = saved(_nodes(candidates, width, segments, parts))

    def named(batch):
        for segment, ids, query_ids, _, scores, own in _parts(batch):
            scores = np.where(own, -np.inf, scores)
            best = np.argpartition(-scores, min(NAMED * k, len(ids)) - 1, axis=1)[:, :NAMED * k]
            found = np.take_along_axis(scores, best, 1)
            rows, columns = np.nonzero(np.isfinite(found))
            yield _entries(segment, query_ids[rows], ids[best[rows, columns]], found[rows, columns])
            lowest = np.where(own, np.inf, scores).min(axis=1)
            some = np.isfinite(lowest)
            yield _entries(segment, query_ids[some], np.full(some.sum(), -1), lowest[some]).set_column(
                2, "id", pa.nulls(int(some.sum()), pa.int64()))

    def scored(pairs):
        product = F.aggregate(F.zip_with("vector", "query_vector", lambda a, b: F.coalesce(a * b, F.lit(0))),
                              F.lit(0).cast("long"), lambda total, x: total + x)
        asking = queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query_vector"))
        return pairs.join(candidates, "id").join(asking, "query_id").select("query_id", "id", product.alias("score"))

    layout = "segment int, query_id long, id long, part_score double"
    lists = saved(map_arrow(_meetings(nodes, _nodes(queries, width, segments, 1), parts), named, layout))
    lows = (lists.filter("id is null").groupBy("query_id", "segment").agg(F.min("part_score").alias("low"))
            .groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("segment", "low"))).alias("lows"),
                                     F.sum("low").alias("low_sum")))
    tops = _best(lists.filter("id is not null"), ["query_id", "segment"], [F.desc("part_score"), F.col("id")], NAMED * k)
    kth = _best(scored(tops.select("query_id", "id").distinct()), ["query_id"], [F.desc("score"), F.col("id")], k).groupBy(
        "query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff"))
    # Shares are fractions; half a unit less covers their rounding, as scores are whole.
    share = F.greatest((F.coalesce(F.col("cutoff"), F.col("low_sum")) - 0.5 - F.col("low_sum")) / segments, F.lit(0.0))
    limits = saved(lows.join(kth, "query_id").select("query_id", "lows", "low_sum", "cutoff", share.alias("share")))

    def sufficient(batch):
        for segment, ids, query_ids, query_values, scores, own in _parts(batch, extra=1):
            rows, columns = np.nonzero((scores >= query_values[:, -1:]) & ~own)
            yield _entries(segment, query_ids[rows], ids[columns], scores[rows, columns])

    asked = queries.join(limits, queries.id == limits.query_id).select(
        "id", "vector", F.transform("lows", lambda x: x["low"] + F.col("share")).alias("shares"))
    entries = map_arrow(_meetings(nodes, _nodes(asked, width, segments, 1, "shares"), parts), sufficient, layout)
    known = entries.groupBy("query_id", "id").agg(F.sum("part_score").alias("known"), F.collect_set("segment").alias("segments"))
    unknown = F.aggregate(F.filter("lows", lambda x: ~F.array_contains("segments", x["segment"])), F.lit(0.0),
                          lambda total, x: total + x["low"] + F.col("share"))
    open_ones = known.join(limits, "query_id").filter(
        F.col("cutoff").isNull() | (F.col("known") + unknown >= F.col("cutoff") - 0.5)).select("query_id", "id")
    return _best(scored(open_ones), ["query_id"], [F.desc("score"), F.col("id")], k).select(
        "query_id", F.col("place").alias("rank"), F.col("id").alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one.  A score beyond 64 bits is only in ``exact_score``."""
    vectors = scaled(read_documents(spark, tables_dir, "embeddings"))
    return nearest(vectors, vectors.filter("id % 50 = 0")).select(
        "query_id", "rank", "vec_id", F.col("score").try_cast("long").alias("score"), F.col("score").alias("exact_score"))
