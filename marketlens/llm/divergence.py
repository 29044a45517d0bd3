"""How far the sources of each language differ in their words, and in which words.

A language keeps the terms that stand in enough of its documents.  The kept terms, sorted, are
built into minimal acyclic transducers, which give each term its place in the sorted order.  The
texts are then counted a second time through these transducers, so that all later steps
work on numbers.  A source is compared with each other source of its language and with the
language as a whole, by the squared difference of smoothed shares.

The vocabulary is dealt into ranges of ``RANGE`` terms with a transducer each, and every task
holds one of them at a time: no task or broadcast grows with the vocabulary.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read_documents, saved

#: Terms of one transducer.
RANGE = 1 << 16
#: Terms whose shares are compared at once.
BLOCK = 1 << 11
#: Different terms that a task counts before it passes them on.
HELD_TERMS = 1_000_000
#: Kept terms of documents that share one copy of the transducers when the texts are counted.
OCCURRENCES_PER_COPY = 10_000_000_000
#: Shares are whole parts of this number.
WHOLE = 1_000_000_000
#: Letters and all bytes of characters beyond ASCII make terms; everything else separates them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: An edge of a transducer: state and byte, the state it leads to, what it adds to the
#: term's place, and whether a term ends there.
EDGE = np.dtype([("key", "<i8"), ("target", "<i4"), ("adds", "<i4"), ("ends", "?")])


def text_terms(text: bytes) -> list[bytes]:
    """The runs of letters and non-ASCII characters of a text, A to Z in lower case."""
    return text.translate(TERM_BYTES).split()


def build_transducer(terms: Iterable[bytes]) -> np.ndarray:
    """The edges, sorted by key, of the smallest acyclic automaton that accepts the sorted
    ``terms``; what the edges of a term's path add up to is the term's place.  The last edge
    leaves the starting state."""
    states: dict[tuple, int] = {}
    sizes: list[int] = []
    open_nodes: list[list] = [[False, []]]

    def close(node: list) -> int:
        state = (node[0], tuple(node[1]))
        if state not in states:
            states[state] = len(sizes)
            sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
        return states[state]

    def shorten(path: bytes, length: int) -> None:
        while len(open_nodes) > length + 1:
            done = close(open_nodes.pop())
            open_nodes[-1][1].append((path[len(open_nodes) - 1], done))

    last = b""
    for term in terms:
        common = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
        shorten(last, common)
        open_nodes.extend([False, []] for _ in term[common:])
        open_nodes[-1][0] = True
        last = term
    shorten(last, 0)
    close(open_nodes[0])

    edges = []
    for state, (ends, leads) in enumerate(states):
        adds = int(ends)
        for byte, target in leads:
            edges.append((state << 8 | byte, target, adds, False))
            adds += sizes[target]
    table = np.array(edges, EDGE)
    ending = np.fromiter((ends for ends, _ in states), bool, len(states))
    table["ends"] = ending[table["target"]]
    return table


class Transducer:
    """Finds the places of many terms at once."""

    def __init__(self, edges: np.ndarray):
        self.keys, self.targets, self.adds, self.ends = (np.ascontiguousarray(edges[name]) for name in EDGE.names)

    def places(self, terms: list[bytes]) -> np.ndarray:
        """The place of each term in the sorted vocabulary, -1 where it is not in it."""
        letters = np.frombuffer(b"".join(terms), np.uint8)
        lengths = np.fromiter(map(len, terms), np.int64, len(terms))
        starts = np.cumsum(lengths) - lengths
        found = np.full(len(terms), -1, np.int64)
        rows = np.arange(len(terms))
        states = np.full(len(terms), self.keys[-1] >> 8)
        sums = np.zeros(len(terms), np.int64)
        depth = 0
        while len(rows):
            wanted = states << 8 | letters[starts[rows] + depth]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            on = self.keys[at] == wanted
            rows, at, sums = rows[on], at[on], sums[on]
            sums = sums + self.adds[at]
            depth += 1
            whole = lengths[rows] == depth
            complete = whole & self.ends[at]
            found[rows[complete]] = sums[complete]
            rows, states, sums = rows[~whole], self.targets[at[~whole]].astype(np.int64), sums[~whole]
        return found


def _counted(batches: Iterator[pa.RecordBatch], once_per_text: bool) -> Iterator[dict[tuple, Counter]]:
    """Term counts of a task's texts by ``(lang, source)``, or ``(lang,)`` where there is no source
    column, passed on whenever many are held."""
    held: dict[tuple, Counter] = defaultdict(Counter)
    for batch in batches:
        owners = zip(*(batch[name].to_pylist() for name in batch.schema.names if name != "text"))
        size = 0
        for owner, text in zip(owners, batch["text"]):
            terms = text_terms(text.as_buffer().to_pybytes())
            held[owner].update(set(terms) if once_per_text else terms)
            size += len(terms)
            if size > HELD_TERMS:
                size = 0
                if sum(map(len, held.values())) > HELD_TERMS:
                    yield held
                    held = defaultdict(Counter)
        if sum(map(len, held.values())) > HELD_TERMS:
            yield held
            held = defaultdict(Counter)
    yield held


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """``lang, term, documents``: the terms that stand in ``least_documents`` of a language."""
    def run(batches):
        for held in _counted(batches, once_per_text=True):
            for (lang,), counts in held.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(counts), pa.string()),
                    "term": pa.array(list(counts), pa.binary()).cast(pa.string()),
                    "documents": pa.array(np.fromiter(counts.values(), np.int64, len(counts)))})

    return (docs.select("lang", "text").mapInArrow(run, "lang string, term string, documents long")
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
            .filter(F.col("documents") >= least_documents))


def vocabulary_ranges(kept: DataFrame) -> DataFrame:
    """``lang, first, n_terms, terms, edges``: the kept terms in ranges of the sorted order, each with its
    transducer and its terms joined by spaces."""
    def run(batches):
        lang, terms = None, []

        def done():
            return pa.RecordBatch.from_pydict({
                "lang": pa.array([lang], pa.string()), "first": pa.array([terms[0]], pa.binary()),
                "n_terms": pa.array([len(terms)], pa.int64()), "terms": pa.array([b" ".join(terms)], pa.binary()),
                "edges": pa.array([build_transducer(terms).tobytes()], pa.binary())})

        for batch in batches:
            for owner, term in zip(batch["lang"].to_pylist(), batch["term"].to_pylist()):
                if terms and (owner != lang or len(terms) == RANGE):
                    yield done()
                    terms = []
                lang = owner
                terms.append(term)
        if terms:
            yield done()

    ordered = kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    return ordered.select("lang", F.col("term").cast("binary").alias("term")).mapInArrow(
        run, "lang string, first binary, n_terms long, terms binary, edges binary")


def dealt_terms(docs: DataFrame, firsts: dict[str, list[bytes]], copies: int) -> DataFrame:
    """``lang, range, copy, source, terms, times``: each task's terms of a source and how often they
    stand there, dealt to the range that would hold them."""
    def run(batches):
        copy = TaskContext.get().partitionId() % copies
        for held in _counted(batches, once_per_text=False):
            for (lang, source), counts in held.items():
                starts = firsts.get(lang)
                if not starts or not counts:
                    continue
                ranges = np.fromiter((bisect_right(starts, term) for term in counts), np.int64, len(counts)) - 1
                order = np.argsort(ranges, kind="stable")
                order = order[np.searchsorted(ranges[order], 0):]
                terms = np.fromiter(counts, object, len(counts))[order]
                times = np.fromiter(counts.values(), np.int64, len(counts))[order]
                cuts = np.flatnonzero(np.diff(ranges[order], prepend=-1, append=len(starts)))
                spans = list(zip(cuts[:-1], cuts[1:]))
                if spans:
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(spans), pa.string()),
                        "range": pa.array(ranges[order][cuts[:-1]]),
                        "copy": pa.array([copy] * len(spans), pa.int64()),
                        "source": pa.array([source] * len(spans), pa.string()),
                        "terms": pa.array([b" ".join(terms[a:b].tolist()) for a, b in spans], pa.binary()),
                        "times": pa.array([times[a:b].tobytes() for a, b in spans], pa.binary())})

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, range long, copy long, source string, terms binary, times binary")


def counted_places(dealt: DataFrame, ranges: DataFrame, copies: int) -> DataFrame:
    """``lang, source, block, total, places, times``: how often each kept term stands in a source, by its
    place in the sorted vocabulary; places count from the start of a block.

    A range's transducer and the terms dealt to it meet in one task, the transducer first, and
    the terms stream through it.
    """
    def run(batches):
        key = transducer = base = counts = None

        def done():
            used = np.flatnonzero(counts)
            blocks = (base + used) // BLOCK
            cuts = np.append(np.flatnonzero(np.diff(blocks, prepend=-1)), len(used))
            spans = list(zip(cuts[:-1], cuts[1:]))
            return pa.RecordBatch.from_pydict({
                "lang": pa.array([key[0]] * len(spans), pa.string()),
                "source": pa.array([key[3]] * len(spans), pa.string()),
                "block": pa.array(blocks[cuts[:-1]], pa.int64()),
                "total": pa.array([int(counts[used[a:b]].sum()) for a, b in spans], pa.int64()),
                "places": pa.array([((base + used[a:b]) % BLOCK).astype("<u2").tobytes() for a, b in spans], pa.binary()),
                "times": pa.array([counts[used[a:b]].tobytes() for a, b in spans], pa.binary())})

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                owner = (row["lang"], row["range"], row["copy"], row["source"])
                if owner != key and counts is not None and counts.any():
                    yield done()
                if row["edges"] is not None:
                    transducer, base = Transducer(np.frombuffer(row["edges"], EDGE)), row["base"]
                    key, size, counts = owner, row["n_terms"], None
                    continue
                if owner != key:
                    key, counts = owner, np.zeros(size, np.int64)
                places = transducer.places(row["terms"].split())
                known = places >= 0
                counts[places[known]] += np.frombuffer(row["times"], np.int64)[known]
        if counts is not None and counts.any():
            yield done()

    tools = ranges.select("lang", "range", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("copy"),
                          "base", "n_terms", "edges")
    keys = ["lang", "range", "copy"]
    return (dealt.unionByName(tools, allowMissingColumns=True).repartition(*keys)
            .sortWithinPartitions(*keys, F.col("source").asc_nulls_first())
            .mapInArrow(run, "lang string, source string, block long, total long, places binary, times binary"))


def shares(times: np.ndarray, totals: np.ndarray | int, n_terms: int) -> np.ndarray:
    """One more than the whole parts of ``WHOLE`` that each term has, every term counted once more
    than it stands there.  Divides digit by digit, so that no product leaves 64 bits."""
    whole = totals + n_terms
    parts, rest = np.zeros_like(times), times + 1
    for _ in range(3):
        rest = rest * 1000
        parts = parts * 1000 + rest // whole
        rest = rest % whole
    return parts + 1


def compared_blocks(counted: DataFrame, sources: dict[str, dict[str, int]], n_terms: dict[str, int],
                    most_terms: int) -> DataFrame:
    """``lang, source, other, place, value``: for each block of terms, the sum of the differences between two
    sources (``other`` set), and the terms that could be among a source's first (``place`` set)."""
    def run(key, rows):
        lang, block = (x.as_py() for x in key)
        names = {source: i for i, source in enumerate(sources[lang])}
        totals = np.fromiter(sources[lang].values(), np.int64)
        times = np.zeros((len(names), min(BLOCK, n_terms[lang] - block * BLOCK)), np.int64)
        for source, places, counts in zip(*(rows[c].to_pylist() for c in ("source", "places", "times"))):
            times[names[source], np.frombuffer(places, "<u2")] += np.frombuffer(counts, np.int64)
        own = shares(times, totals[:, None], n_terms[lang])
        common = shares(times.sum(axis=0), int(totals.sum()), n_terms[lang])
        found = []
        for i, other in enumerate(names):
            sums = ((own - own[i]) ** 2 // own[i]).sum(axis=1)
            found += [(source, other, None, int(value)) for source, value in zip(names, sums) if source != other]
            above = np.flatnonzero((times[i] > 0) & (own[i] > common))
            values = (own[i, above] - common[above]) ** 2 // common[above]
            for k in np.argsort(-values, kind="stable")[:most_terms]:
                found.append((other, None, int(block * BLOCK + above[k]), int(values[k])))
        source, other, place, value = zip(*found) if found else ((), (), (), ())
        return pa.table({"lang": pa.array([lang] * len(found), pa.string()), "source": pa.array(source, pa.string()),
                         "other": pa.array(other, pa.string()), "place": pa.array(place, pa.int64()),
                         "value": pa.array(value, pa.int64())})

    return counted.groupBy("lang", "block").applyInArrow(
        run, "lang string, source string, other string, place long, value long")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: for each source of a language how far every other source
    is from it (part ``pair``), and the ``most_terms`` terms that it uses most above the
    language as a whole (part ``term``).

    A null text, language or source counts as the empty string.  Rows count as often as they occur.
    Shares and differences are whole numbers, so that the result is exact.  Ties go to the item that sorts first
    by its bytes.  A language without kept terms has pairs of value 0 and no terms; without
    documents there are no rows.  Other columns of ``docs`` are not read.  What comes to the driver is a row per source
    of a language and one per ``RANGE`` terms.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"))), text.alias("text"))
    groups = docs.select("lang", "source").distinct()
    kept = saved(kept_terms(docs, least_documents))
    ranges = saved(vocabulary_ranges(kept))
    firsts: dict[str, list[bytes]] = defaultdict(list)
    sizes: dict[str, list[int]] = defaultdict(list)
    for row in ranges.select("lang", "first", "n_terms").sort("lang", "first").collect():
        firsts[row["lang"]].append(bytes(row["first"]))
        sizes[row["lang"]].append(row["n_terms"])
    n_terms = {lang: sum(counts) for lang, counts in sizes.items()}
    bases = [(lang, bytearray(first), i, base) for lang, counts in sizes.items()
             for i, (first, base) in enumerate(zip(firsts[lang], accumulate(counts, initial=0)))]
    numbered = ranges.join(docs.sparkSession.createDataFrame(bases, "lang string, first binary, range long, base long"),
                           ["lang", "first"])

    copies = 1 + (kept.agg(F.sum("documents")).first()[0] or 0) // OCCURRENCES_PER_COPY
    counted = saved(counted_places(dealt_terms(docs, dict(firsts), copies), numbered, copies))
    sources: dict[str, dict[str, int]] = defaultdict(dict)
    totals = groups.join(counted.groupBy("lang", "source").agg(F.sum("total").alias("total")), ["lang", "source"], "left")
    for row in totals.sort("lang", "source").collect():
        sources[row["lang"]][row["source"]] = row["total"] or 0

    compared = saved(compared_blocks(counted, dict(sources), n_terms, most_terms))
    return _ranked_pairs(compared, groups).unionByName(_ranked_terms(compared, numbered, most_terms))


def _ranked(rows: DataFrame, part: str, tie: Column) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)
    return rows.select("*", F.lit(part).alias("part"), F.row_number().over(order).alias("rank"))


def _ranked_pairs(compared: DataFrame, groups: DataFrame) -> DataFrame:
    sums = compared.filter("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = groups.join(groups.withColumnRenamed("source", "other"), "lang").filter("source != other")
    rows = pairs.join(sums, ["lang", "source", "other"], "left").fillna(0, ["value"]).withColumnRenamed("other", "item")
    return _ranked(rows, "pair", F.col("item")).select("lang", "source", "part", "item", "value", "rank")


def _ranked_terms(compared: DataFrame, numbered: DataFrame, most_terms: int) -> DataFrame:
    first = _ranked(compared.filter("place is not null"), "term", F.col("place")).filter(F.col("rank") <= most_terms)
    terms = numbered.select("lang", "base", F.posexplode(F.split(F.col("terms").cast("string"), " ")).alias("at", "item"))
    return first.join(terms.select("lang", (F.col("base") + F.col("at")).alias("place"), "item"), ["lang", "place"]).select(
        "lang", "source", "part", "item", "value", "rank")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and in which words."""
    return source_divergence(read_documents(spark, tables_dir))


#: The same result in DuckDB.
SOURCE_DIFFERENCES_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
times AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
source_shares AS (
  SELECT lang, source, term, coalesce(n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(n, 0) + 1)) // (sum(coalesce(n, 0)) OVER (PARTITION BY lang, source) + v) AS p
  FROM sources JOIN kept USING (lang) JOIN sizes USING (lang) LEFT JOIN times USING (lang, source, term)),
lang_shares AS (
  SELECT lang, term, 1 + (1000000000::HUGEINT * (sum(n) + 1)) // (sum(sum(n)) OVER (PARTITION BY lang) + any_value(v)) AS q
  FROM times JOIN sizes USING (lang) GROUP BY lang, term),
sums AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM source_shares a JOIN source_shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL),
results AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN sums ON sums.lang = a.lang AND sums.source = a.source AND sums.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q
  FROM source_shares JOIN lang_shares USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (
  SELECT lang, source, part, item, value::BIGINT AS value,
         row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
  FROM results)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 200
"""
