"""Document quality, learned from labelled documents by gradient-boosted trees.

Each text is reduced to a few dozen statistics of its characters, words and lines.  The trees
are grown on histograms of these statistics and kept as flat arrays, so that a task walks all
texts of a batch down a tree at once.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import map_arrow, read_documents

#: Kinds of bytes whose shares of a text are statistics.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r\x0b\x0c", b".,;:", b"!?",
         b"'\"", b"()[]{}<>", b"/\\|", b"#$%&*", b"+-=_~^`@", bytes(range(128, 256)),
         bytes(b for b in range(128) if b < 9 or 13 < b < 32 or b == 127)]
IN_KIND = np.zeros((256, len(KINDS)))
for _kind, _members in enumerate(KINDS):
    IN_KIND[list(_members), _kind] = 1
UPPER = IN_KIND[:, 0] > 0
BLANK = IN_KIND[:, 3:5].any(axis=1)
PUNCTUATION = IN_KIND[:, 5:12].any(axis=1)
N_STATISTICS = len(KINDS) + 13
BINS = 64


def text_statistics(text: bytes) -> np.ndarray:
    """The statistics of one whole text; those of a text without words are zero."""
    found = np.zeros(N_STATISTICS)
    words = text.split()
    if not words:
        return found
    chars = np.frombuffer(text, np.uint8)
    counts = np.bincount(chars, minlength=256)
    share = counts[counts > 0] / len(chars)
    found[:len(KINDS)] = counts @ IN_KIND / len(chars)
    blank = BLANK[chars]
    starts = np.append(~blank[:1], blank[:-1] & ~blank[1:])
    ends = np.append(~blank[:-1] & blank[1:], ~blank[-1:])
    times = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    found[len(KINDS):] = (
        np.log1p(len(chars)), np.log1p(len(words)), sum(map(len, words)) / len(words), max(map(len, times)),
        len(times) / len(words), max(times.values()) / len(words), len(set(lines)) / len(lines), len(words) / len(lines),
        UPPER[chars[starts]].mean(), PUNCTUATION[chars[ends]].mean(), PUNCTUATION[chars[starts]].mean(),
        -(share * np.log2(share)).sum(), len(zlib.compress(text, 1)) / len(text))
    return found


@dataclass
class BoostedTrees:
    """Complete binary trees side by side: node i leads to 2i + 1, or to 2i + 2 where its statistic
    exceeds its limit.  ``values`` holds the leaves of each tree."""
    start: float
    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        total = np.full(len(statistics), self.start)
        rows = np.arange(len(statistics))
        inner = self.features.shape[1]
        for features, limits, values in zip(self.features, self.limits, self.values):
            nodes = np.zeros(len(statistics), np.int64)
            while len(nodes) and nodes[0] < inner:
                nodes = 2 * nodes + 1 + (statistics[rows, features[nodes]] > limits[nodes])
            total += values[nodes - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(statistics: np.ndarray, labels: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15,
               damping: float = 5.0) -> BoostedTrees:
    """Fit trees to labels 0 and 1 by Newton steps on the logistic loss.  Without both labels no tree splits."""
    n, width = statistics.shape
    inner = 2 ** depth - 1
    mean = (labels.sum() + 1) / (n + 2)
    model = BoostedTrees(float(np.log(mean / (1 - mean))), np.zeros((n_trees, inner), np.int64),
                         np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1)))
    if not 0 < labels.sum() < n:
        return model
    cuts = np.quantile(statistics, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    bins = np.stack([np.searchsorted(cuts[f], statistics[:, f]) for f in range(width)])
    total = np.full(n, model.start)
    for features, limits, values in zip(model.features, model.limits, model.values):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        nodes = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            places = (nodes - first) * BINS + bins
            g, h = (np.stack([np.bincount(p, weight, count * BINS) for p in places]).reshape(width, count, BINS)
                    .cumsum(axis=2) for weight in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + damping) + (all_g - g) ** 2 / (all_h - h + damping) - all_g ** 2 / (all_h + damping))[:, :, :-1]
            best = gain.transpose(1, 0, 2).reshape(count, -1).argmax(axis=1)
            chosen, at = best // (BINS - 1), best % (BINS - 1)
            useful = gain[chosen, np.arange(count), at] > 1e-6
            features[first:first + count] = chosen
            limits[first:first + count] = np.where(useful, cuts[chosen, at], np.inf)
            nodes = 2 * nodes + 1 + (statistics[np.arange(n), features[nodes]] > limits[nodes])
        leaves = nodes - inner
        values[:] = rate * np.bincount(leaves, slope, inner + 1) / (np.bincount(leaves, bend, inner + 1) + damping)
        total += values[leaves]
    return model


def _with_statistics(rows: DataFrame, others: str) -> DataFrame:
    """``rows`` with an array of statistics in place of their text."""
    def batch(rows):
        found = np.stack([text_statistics(text.as_buffer().to_pybytes()) for text in rows["text"]])
        keep = [name for name in rows.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(rows[name] for name in keep), pa.FixedSizeListArray.from_arrays(found.ravel(), N_STATISTICS).cast(
                pa.list_(pa.float64()))], [*keep, "statistics"])
    return map_arrow(rows, batch, f"{others}, statistics array<double>")


def _plain(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", most_rows: int = 50_000) -> BoostedTrees:
    """Trees fitted to at most ``most_rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1, and labels without a document, are left out.  Without labels every document scores 0.5.
    """
    chosen = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
              .filter("doc_id is not null and label in (0, 1)").orderBy(F.xxhash64("doc_id"), "label").limit(most_rows))
    rows = _with_statistics(_plain(docs, id_col, text_col).join(chosen, "doc_id"), "doc_id long, label int")
    table = rows.orderBy(F.xxhash64("doc_id"), "label", "statistics").limit(most_rows).toArrow()
    statistics = np.asarray(table["statistics"].combine_chunks().flatten()).reshape(-1, N_STATISTICS)
    return grow_trees(statistics, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: BoostedTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: the chance that each document is a good one, 0 to 1.

    A null text counts as empty.  Rows that repeat an id are scored each for itself.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batch(rows):
        found = np.stack([text_statistics(text.as_buffer().to_pybytes()) for text in rows["text"]])
        yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "score": shared.value.scores(found)})

    return map_arrow(_plain(docs, id_col, text_col), batch, "doc_id long, score double")


def held_out(id_column: Column) -> Column:
    """The third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels that are not held out."""
    docs = read_documents(spark, tables_dir)
    labels = read_documents(spark, tables_dir, "labels")
    model = learn_quality(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
