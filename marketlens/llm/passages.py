"""Removal of passages that repeat across or within documents.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  Spark brings equal
hashes together, counts them, and all but the earliest place of a window are marked.  Marked windows
that overlap or touch merge into maximal intervals, which are then cut out.

Hashes travel in blocks: a task keeps the first place of each hash it sees, deals these by
their leading bits, and packs what belongs together into a few binary columns.  A window that
stands in a third of all documents thus reaches its bucket once per block, not once per
document, and a window costs about ten bytes of shuffle.  A hash has 64 bits: among
10^9 windows, two different ones share a hash with a probability of about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import BREAKS, map_arrow, read_documents, slices

WINDOW = 20
#: Bytes of text hashed at once, and windows per bucket.
TEXT_AT_ONCE, BUCKET_WINDOWS = 4 << 20, 1 << 20
#: Odd multipliers of the two polynomials: over the bytes of a word, over the words of a window.
BYTE_BASE, WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BYTE_VALUES[list(BREAKS.encode())] = 0


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of binary texts in turn, and the number of words of each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    values = BYTE_VALUES[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = values[starts[0]:]
    values *= np.cumprod(np.full(lengths.max(), BYTE_BASE))[place]
    hashes = np.add.reduceat(values, starts - starts[0])
    return mixed(hashes), np.diff(np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``hashes, texts, starts``: the hash of each window, its text's row and its first word."""
    total = max(len(words) - window + 1, 0)
    hashes = np.zeros(total, np.uint64)
    for k in range(window):
        hashes = hashes * WORD_BASE + words[k:k + total]
    texts = np.repeat(np.arange(len(counts)), counts)[:total]
    starts = (np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts))[:total]
    whole = starts + window <= counts[texts]
    return mixed(hashes[whole]), texts[whole], starts[whole]


def _later(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the earliest place of each hash stands, and all places after the earliest."""
    order = np.lexsort((starts, docs, hashes))
    h, d, s = hashes[order], docs[order], starts[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
    return order[new], order[(d != d[lead]) | (s != s[lead])]


def _planes(values: np.ndarray) -> bytes:
    """Small 32-bit numbers with equal bytes side by side, which compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _dealt(keys: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per key, with that key's numbers packed into binary columns."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.diff(keys, prepend=-1))
    if len(cuts):
        spans = list(zip(cuts, np.append(cuts[1:], len(keys))))
        packed = {"hashes": lambda x: x.view(np.uint8).reshape(-1, 8)[:, :7].tobytes(),
                  "docs": lambda x: x.astype("<i8").tobytes(), "starts": _planes}
        yield pa.RecordBatch.from_pydict({"part": pa.array(keys[cuts].astype(np.int64))} | {
            name: pa.array([packed[name](values[order[a:b]]) for a, b in spans], pa.binary())
            for name, values in columns.items()})


def _joined(rows: pa.Table, name: str) -> list[bytes]:
    return [x for x in rows[name].to_pylist() if x]


def _places(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    docs = [np.frombuffer(x, "<i8") for x in _joined(rows, "docs")]
    starts = [_numbers(x) for x in _joined(rows, "starts")]
    none = np.empty(0, np.int64)
    return np.concatenate(docs or [none]), np.concatenate(starts or [none])


def _owners(ids: np.ndarray, bits: int) -> np.ndarray:
    """The part that gathers a document's places."""
    return (mixed(ids.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def dealt_windows(rows: pa.RecordBatch, window: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The windows of some texts, dealt to ``2 ** bits`` parts.

    The first place of each hash goes where equal hashes meet.  The later ones are known to repeat
    and need no counting: they have no hash and go by document, so that a text with
    many copies, whose windows are the same everywhere, still spreads over all parts.
    """
    ids = rows["doc_id"].to_numpy()
    hashes, text, starts = window_hashes(*word_hashes(rows["text"]), window)
    first, later = _later(hashes, ids[text], starts)
    first.sort()
    later.sort()
    yield from _dealt((hashes[first] >> np.uint64(64 - bits)).astype(np.int64), hashes=hashes[first],
                      docs=ids[text[first]], starts=starts[first])
    for known in _dealt(_owners(ids[text[later]], bits), docs=ids[text[later]], starts=starts[later]):
        yield pa.RecordBatch.from_arrays([known["part"], pa.nulls(len(known), pa.binary()), known["docs"], known["starts"]],
                                         ["part", "hashes", "docs", "starts"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """``doc_id, passages``: for each document with words to remove, the maximal intervals of
    word positions (``first`` inclusive, ``stop`` exclusive, in order) covered by windows that
    also start earlier: in a document with a smaller id, or earlier in the same one.

    Texts that are null or shorter than a window have none.  Rows that repeat an id count as
    one document; rows without an id take no part.  Other columns of ``docs`` are not read.
    """
    texts = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(8, (size // 6 // BUCKET_WINDOWS).bit_length())
    layout = "part long, hashes binary, docs binary, starts binary"

    def hashed(batch):
        for rows in slices(batch, [len(x.as_buffer() or b"") for x in batch["text"]], TEXT_AT_ONCE):
            yield from dealt_windows(rows, window, bits)

    def counted(rows: pa.Table) -> pa.Table:
        known = rows.filter(rows["hashes"].is_null())
        rows = rows.filter(rows["hashes"].is_valid())
        low = np.frombuffer(b"".join(_joined(rows, "hashes")), np.uint8).reshape(-1, 7)
        hashes = np.zeros((len(low), 8), np.uint8)
        hashes[:, :7] = low
        hashes = hashes.view("<u8").ravel()
        ids, starts = _places(rows)
        order = np.argsort(hashes)
        equal = np.diff(hashes[order]) == 0
        shared = order[np.append(equal, False) | np.append(False, equal)] if len(order) else order
        _, later = _later(hashes[shared], ids[shared], starts[shared])
        known_ids, known_starts = _places(known)
        ids, starts = np.append(ids[shared[later]], known_ids), np.append(starts[shared[later]], known_starts)
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        return pa.Table.from_batches(_dealt(_owners(ids, bits), docs=ids, starts=starts), pa.schema(
            [("part", pa.int64()), ("docs", pa.binary()), ("starts", pa.binary())]))

    def merged(rows: pa.Table) -> pa.Table:
        ids, starts = _places(rows)
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + window)
        cuts = np.flatnonzero(new)
        passages = pa.StructArray.from_arrays(
            [pa.array(starts[cuts]), pa.array(starts[np.append(cuts[1:], len(ids)) - 1] + window)], ["first", "stop"])
        owners = ids[cuts]
        edges = np.append(np.flatnonzero(np.diff(owners, prepend=owners[0] - 1)), len(owners))
        return pa.table({"doc_id": owners[edges[:-1]],
                         "passages": pa.ListArray.from_arrays(edges.astype(np.int32), passages)})

    return (map_arrow(texts, hashed, layout)
            .groupBy("part").applyInArrow(counted, "part long, docs binary, starts binary")
            .groupBy("part").applyInArrow(merged, "doc_id long, passages array<struct<first: long, stop: long>>"))


def _outside(words: Column, passages: Column) -> Column:
    """The words that no passage covers."""
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(passages, lambda p: p["stop"]))
    stops = F.concat(F.transform(passages, lambda p: p["first"]), F.array(F.size(words).cast("long")))
    return F.flatten(F.zip_with(begins, stops, lambda a, b: F.slice(
        words, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, passages, text`` per row of ``docs``: its number of words, the intervals removed
    (null: none) and the words left, joined by one space.  See ``repeated_passages``."""
    passages = repeated_passages(docs, id_col, text_col, window).withColumnRenamed("doc_id", "owner")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", "[ \\x09-\\x0D]+"), "")
    split = texts.join(passages, texts.doc_id == passages.owner, "left").select("doc_id", "passages", words.alias("words"))
    kept = F.when(F.col("passages").isNull(), F.col("words")).otherwise(_outside(F.col("words"), F.col("passages")))
    return split.select("doc_id", F.size("words").cast("long").alias("n_words"), "passages",
                        F.array_join(kept, " ").alias("text"))


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words repeat an earlier passage, and a hash of what is left."""
    removed = F.aggregate(F.coalesce("passages", F.array()), F.lit(0).cast("long"),
                          lambda n, p: n + p["stop"] - p["first"])
    return without_repeated_passages(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
