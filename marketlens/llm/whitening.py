"""Whitening of embeddings: their principal components, each scaled to unit variance.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred vectors.  Each step
takes one pass over them, in which every task multiplies its rows X by a direction v and
their transpose by the product u = Xv; only sums over dimensions leave a task.  A left vector u
is never stored: it is Xw for a short w, which is kept instead.  All new directions are made
orthogonal to all earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_documents, saved, slices

#: Vectors of one block, in bytes.
BLOCK_BYTES = 4 << 20
#: Vectors that one task multiplies in a pass, in bytes, beside those that keep every core busy.
TASK_BYTES = 64 << 20
#: Whole numbers beyond this size count as this large.
LARGEST = 1 << 60
#: A direction this much shorter than the whole is nothing but rounding.
ROUNDING = 1e-10
#: Components of a smaller share of the first one's variance can't be told from rounding.
LEAST_VARIANCE = 1e-13


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, offset: int) -> DataFrame:
    """``id, x``: the usable vectors as whole numbers ``floor(scale * c) + offset``."""
    bound = float(LARGEST)
    whole = F.transform("v", lambda c: F.floor(F.greatest(F.lit(-bound), F.least(F.lit(bound), c * scale))) + offset)
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .filter("v is not null and forall(v, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))")
            .select("id", whole.alias("x")))


def _matrix(column: pa.Array, dimensions: int, offset: int) -> np.ndarray:
    """The rows of a list column side by side; what a short one lacks counts as zero."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dimensions).all():
        return values.reshape(len(lengths), dimensions)
    full = np.full((len(lengths), dimensions), offset, np.int64)
    full[np.arange(dimensions) < lengths[:, None]] = values
    return full


class Blocks:
    """The different vectors of a table, kept as blocks that tasks read fast."""

    def __init__(self, rows: DataFrame, offset: int):
        self.dimensions = dimensions = rows.agg(F.max(F.size("x"))).first()[0] or 0

        def pack(batches):
            for batch in batches:
                for part in slices(batch, [dimensions * 8] * len(batch), BLOCK_BYTES):
                    x = _matrix(part["x"], dimensions, offset)
                    small = x.astype("<i4")
                    packed = (small if (small == x).all() else x).tobytes()
                    yield pa.RecordBatch.from_pydict({"n": pa.array([len(x)], pa.int64()), "x": pa.array([packed], pa.binary())})

        packed = saved(rows.select("x").distinct().mapInArrow(pack, "n long, x binary"))
        self.n = packed.agg(F.sum("n")).first()[0] or 0
        tasks = self.n * dimensions * 4 // TASK_BYTES + rows.sparkSession.sparkContext.defaultParallelism
        self.rows = packed.coalesce(tasks)
        self.sums = np.zeros(dimensions, object)
        if self.n and dimensions:
            parts = self._summed(lambda x: np.stack([x >> 40, x >> 20 & 0xFFFFF, x & 0xFFFFF]).sum(axis=1).ravel(),
                                 3 * dimensions, "long").astype(object).reshape(3, dimensions)
            self.sums = (parts[0] << 40) + (parts[1] << 20) + parts[2]
        self.centre = centre_of(self.sums, self.n)

    def _summed(self, function: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
        """The sum over all blocks of an array that ``function`` makes of each.  Every task sends one array."""
        dimensions, dtype = self.dimensions, np.int64 if kind == "long" else np.float64

        def one_row(total):
            return pa.RecordBatch.from_pydict({"total": pa.array([total], pa.list_(pa.from_numpy_dtype(dtype)))})

        def blocks(batches):
            total = np.zeros(size, dtype)
            for batch in batches:
                for n, packed in zip(batch["n"].to_pylist(), batch["x"]):
                    packed = packed.as_buffer()
                    total += function(np.frombuffer(packed, f"<i{len(packed) // (n * dimensions)}")
                                      .astype(np.int64).reshape(n, dimensions))
            yield one_row(total)

        def totals(batches):
            total = np.zeros(size, dtype)
            for batch in batches:
                total += batch["total"].flatten().to_numpy().reshape(-1, size).sum(axis=0)
            yield one_row(total)

        schema = f"total array<{kind}>"
        total, = self.rows.mapInArrow(blocks, schema).repartition(1).mapInArrow(totals, schema).collect()
        return np.array(total[0], dtype)

    def summed(self, function: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """As above, over the centred blocks."""
        centre = self.centre
        return self._summed(lambda x: function(centred(x, centre)), size, "double")


def centre_of(sums: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean as its whole part and the rest, so that nothing is lost to a large offset."""
    whole = sums // max(n, 1)
    return whole.astype(np.int64), ((sums - whole * n) / max(n, 1)).astype(np.float64)


def centred(x: np.ndarray, centre: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return (x - centre[0]).astype(np.float64) - centre[1]


def principal_components(blocks: Blocks, most: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray, float]:
    """``directions, deviations, energy``: the first components as columns, the root of the sum of squares along
    each, and the sum of squares of all vectors.

    Goes on until the components have settled and what is not yet accounted for is less than the last
    of them, or all dimensions are used, so that no component is missed, equally strong ones included.
    """
    d = blocks.dimensions
    energy = float(blocks.summed(lambda c: np.array([np.vdot(c, c)]), 1)[0]) if d else 0.0
    if not energy:
        return np.zeros((d, 0)), np.zeros(0), energy
    least = ROUNDING * energy ** 0.5
    random = np.random.default_rng(seed)
    right, left, images = np.zeros((d, d)), np.zeros((d, d)), np.zeros((d, d))
    diagonal, above = np.zeros(d), np.zeros(d)

    def clear(v: np.ndarray, k: int) -> np.ndarray:
        for _ in range(2):
            v = v - right[:, :k] @ (right[:, :k].T @ v)
        return v

    v = random.standard_normal(d)
    for k in range(d):
        right[:, k] = v / np.linalg.norm(v)
        w = right[:, k] - (above[k - 1] * left[:, k - 1] if k else 0)
        image = blocks.summed(lambda c: c.T @ (c @ w), d)
        for _ in range(2):
            shared = left[:, :k].T @ image
            w, image = w - left[:, :k] @ shared, image - images[:, :k] @ shared
        diagonal[k] = max(w @ image, 0.0) ** 0.5
        if diagonal[k] > least:
            left[:, k], images[:, k] = w / diagonal[k], image / diagonal[k]
        else:
            diagonal[k] = 0
        v = clear(images[:, k] - diagonal[k] * right[:, k], k + 1)
        above[k] = np.linalg.norm(v)
        if above[k] <= least:
            above[k], v = 0, clear(random.standard_normal(d), k + 1)
        u, deviations, turn = np.linalg.svd(np.diag(diagonal[:k + 1]) + np.diag(above[:k], 1))
        wanted = min(most, k + 1)
        settled = (above[k] * np.abs(u[k, :wanted]) <= 1e-15 * deviations[0]).all()
        if settled and wanted == most and energy - (deviations ** 2).sum() < deviations[most - 1] ** 2 / 2:
            break
    wanted = int((deviations[:most] ** 2 > LEAST_VARIANCE * deviations[0] ** 2).sum())
    return right[:, :k + 1] @ turn[:wanted].T, deviations[:wanted], energy


def squared_distances(x: np.ndarray, sums: np.ndarray, n: int) -> pa.Array:
    """``sum((n * x - sums) ** 2)`` of each row, exact; null where it leaves 64 bits."""
    whole = sums // n
    x, rest = x - whole.astype(np.int64), sums - whole * n
    if (float(np.abs(x).max(initial=0)) + 1) * n < (2.0 ** 62 / x.shape[1]) ** 0.5:
        return pa.array(((x * n - rest.astype(np.int64)) ** 2).sum(axis=1))
    exact = ((x.astype(object) * n - rest) ** 2).sum(axis=1)
    return pa.array([value if value < 1 << 63 else None for value in exact], pa.int64())


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64,
                     offset: int = 1_000_000, most_components: int = 16) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: each vector's place along
    the first components, in units of their standard deviation.

    A vector's entries c are taken as ``floor(scale * c) + offset``.  Mean and components are those of the ``n`` different
    vectors, so that copies don't weigh more.  ``deviation`` is the squared distance from the mean times ``n * n``,
    ``explained`` a component's share of the variance, and ``identity_error`` how far the covariance of the whitened
    vectors is from the identity at most.

    Vectors that are null or hold a null or a number that is not finite take no part.  A shorter vector counts as ending
    in zeros.  Rows that repeat an id each have their own results.  Directions along which the vectors
    don't differ can't be whitened: equal vectors, or an empty table, give no rows.  Other columns are not read.
    """
    rows = whole_vectors(vectors, id_col, vector_col, scale, offset)
    blocks = Blocks(rows, offset)
    n, dimensions, sums, centre = blocks.n, blocks.dimensions, blocks.sums, blocks.centre
    directions, deviations, energy = principal_components(blocks, most_components)
    count = len(deviations)
    scaled = directions * (n ** 0.5 / deviations)
    explained = deviations ** 2 / (energy or 1)
    error = 0.0
    if count:
        spread = blocks.summed(lambda c: ((c @ scaled).T @ (c @ scaled)).ravel(), count * count) / n
        error = float(np.abs(spread.reshape(count, count) - np.eye(count)).max())

    def run(batches):
        for batch in batches:
            for part in slices(batch, [(dimensions + 8 * count) * 8] * len(batch), BLOCK_BYTES) if count else ():
                x = _matrix(part["x"], dimensions, offset)
                owners = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part["id"].take(pa.array(owners)),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(owners), n),
                    "deviation": squared_distances(x, sums, n).take(pa.array(owners)),
                    "whitened": (centred(x, centre) @ scaled).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(owners), error)})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the first 16 components of all of them."""
    return whitened_vectors(read_documents(spark, tables_dir, "embeddings"))
