"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's fingerprint is the bitwise majority of the hashes of its word shingles.
Two fingerprints link when at most three bits differ.  Pairs are found without comparing
all of them:

* the 64 bits fall into four segments of 16, of which three errors leave one intact;
* the other 48 bits fall into two halves, of which one holds at most one error;
* 23 bits of that half are decoded with the binary Golay code, in which every word lies
  within three bits of exactly one codeword.  One side looks under the codewords of its
  own half and of the 23 words next to it (one or six different ones), the other side
  stands under its own codeword alone, so that they meet.

Keys join the intact segment and the codeword's index: 28 bits.  What meets is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import map_arrow, read_documents, saved
from marketlens.llm.components import connected_components

MAX_BITS = 3
#: Generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101
#: Standing fingerprints from which a key counts as crowded.
CROWD = 1000
#: Hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text: A-Z lower-cased, words between white space, shingles of
    ``shingle_words`` words (a shorter text is one shingle), XXH64 with seed 42."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[:len(words) - last].tolist(), ends[last:].tolist()))
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[i:i + HASHES_AT_ONCE]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Eight one-byte counters add up in each 64-bit lane; 255 rows cannot overflow them.
        lanes = np.add.reduceat(bits.view(np.uint64), np.arange(0, len(bits), 255), axis=0)
        ones += lanes.view(np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a long with the 64 bits) per row; a null or empty text has 0."""
    def batch(rows):
        prints = [fingerprint(t.as_py() or b"", shingle_words) for t in rows["text"]]
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return map_arrow(slim, batch, "doc_id long, fingerprint long")


def golay_indices() -> np.ndarray:
    """For each 23-bit word the 12-bit index of the only codeword within three bits."""
    index = np.arange(4096, dtype=np.int64)
    check = index << 11
    for bit in range(22, 10, -1):
        check = np.where(check >> bit & 1, check ^ GOLAY << (bit - 11), check)
    codewords = index << 11 | check
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.empty(1 << 23, np.uint16)
    table[codewords[:, None] ^ errors] = index[:, None]
    return table


def meeting_keys(prints: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``own`` (n, 8): the keys under which each fingerprint stands; ``near`` (n, 8, 24): those
    under which it looks, with -1 for repeats."""
    flips = np.concatenate(([0], 1 << np.arange(23)))
    own, near = [], []
    for segment in range(4):
        intact = prints >> np.uint64(16 * segment) & np.uint64(0xFFFF)
        below = prints & np.uint64((1 << 16 * segment) - 1)
        above = prints >> np.uint64(16 * segment + 16) if segment < 3 else np.zeros_like(prints)
        rest = below | above << np.uint64(16 * segment)
        for half in range(2):
            word = (rest >> np.uint64(24 * half) & np.uint64(0x7FFFFF)).astype(np.int64)
            prefix = ((segment * 2 + half) << 28 | intact.astype(np.int64) << 12)[:, None]
            keys = np.sort(prefix | table[word[:, None] ^ flips], axis=1)
            keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
            own.append(prefix[:, 0] | table[word])
            near.append(keys)
    return np.stack(own, 1), np.stack(near, 1)


def _keyed(prints: DataFrame, looks: bool) -> DataFrame:
    """``key, fingerprint``: the keys under which fingerprints look, or under which they stand."""
    tables = []

    def batch(rows):
        if not tables:
            tables.append(golay_indices())
        for start in range(0, rows.num_rows, 2000):
            values = rows["fingerprint"].slice(start, 2000).to_numpy(zero_copy_only=False)
            own, near = meeting_keys(values.view(np.uint64), tables[0])
            keys = near if looks else own[:, :, None]
            found = keys >= 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[found]), pa.array(np.repeat(values, found.sum((1, 2))))], ["key", "fingerprint"])
    return map_arrow(prints, batch, "key long, fingerprint long")


def _links_by_words_between(prints: DataFrame) -> DataFrame:
    """The links among ``prints`` without pairing them: two fingerprints at most three bits apart
    have a word between them, within one bit of the first and two of the second.  All
    that meet at such a word hang together, so each links to the smallest there.  At most
    2,081 fingerprints lie that near to a word."""
    flips = [sum(1 << b for b in bits) for n in range(3) for bits in combinations(range(64), n)]
    masks = np.array(flips, np.uint64)

    def batch(rows):
        for start in range(0, rows.num_rows, 200):
            values = rows["fingerprint"].slice(start, 200).to_numpy(zero_copy_only=False)
            words = values.view(np.uint64)[:, None] ^ masks
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.ravel().view(np.int64)), pa.array(np.repeat(values, len(masks))),
                 pa.array(np.tile(np.arange(len(masks)) <= 64, len(values)))], ["word", "fingerprint", "next_to"])
    met = (map_arrow(prints, batch, "word long, fingerprint long, next_to boolean").groupBy("word")
           .agg(F.collect_set("fingerprint").alias("met"), F.max("next_to").alias("linked"))
           .filter("linked and size(met) > 1"))
    return met.select(F.explode("met").alias("a"), F.array_min("met").alias("b")).filter("a != b").distinct()


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that connect the distinct fingerprints in ``prints`` as all pairs at most
    ``max_bits`` apart would.  Keys under which more than ``CROWD`` fingerprints stand would
    pair too many; their fingerprints are linked by the words between them instead,
    which is as exact and grows with their number only."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}: keys meet at no greater distance for certain")
    stands, looks = _keyed(prints, False), _keyed(prints, True)
    crowded = saved(stands.groupBy("key").count().filter(F.col("count") > CROWD).select("key"))
    extra = None
    if max_bits == MAX_BITS and not crowded.isEmpty():
        crowd = stands.unionAll(looks).join(crowded, "key", "left_semi").select("fingerprint").distinct()
        extra = _links_by_words_between(crowd)
        stands = stands.join(crowded, "key", "left_anti")
    a, b = stands.withColumnRenamed("fingerprint", "a"), looks.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    links = a.join(b, (a.key == b.key) & (F.col("a") != F.col("b")) & near).select("a", "b")
    return links.unionAll(extra) if extra is not None else links


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    The component is the smallest id reachable over links of at most ``max_bits`` differing
    bits.  Documents without words have fingerprint 0 and link like any other.  Rows that
    repeat an id are fingerprinted one by one.  Rows without an id get a component only from
    others.  Other columns of ``docs`` are not read.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    components = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(components, distinct.fingerprint == components.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    roots = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = saved(placed.join(roots, "component").select("fingerprint", "component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the class of near copies it is in."""
    return near_duplicate_classes(read_documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
