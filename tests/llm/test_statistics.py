"""Source differences, quality scores and whitening against brute force, on small rows that include odd ones."""

import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import divergence, quality, whitening


def test_transducer_numbers_the_sorted_terms():
    rnd = random.Random(1)
    terms = sorted({"".join(rnd.choices("abé", k=rnd.randint(1, 7))).encode() for _ in range(400)})
    edges = divergence.build_transducer(terms)
    others = [b"", b"abc", b"a" * 500, terms[0] + b"x"]
    places = divergence.Transducer(edges).places(terms + others)
    assert places.tolist() == list(range(len(terms))) + [-1] * len(others)
    shared_ends = divergence.build_transducer([b"aing", b"bing", b"cing"])
    assert len(shared_ends) == 6


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(divergence, "RANGE", 7)
    monkeypatch.setattr(divergence, "BLOCK", 5)
    monkeypatch.setattr(divergence, "HELD_TERMS", 40)
    monkeypatch.setattr(divergence, "OCCURRENCES_PER_COPY", 100)


def by_sql(docs):
    con = duckdb.connect()
    con.register("documents", docs.select("text", "lang", "source").toArrow())
    return Counter(con.execute(divergence.SOURCE_DIFFERENCES_SQL).fetchall())


def test_source_differences_over_many_ranges(spark, small_ranges):
    rnd = random.Random(2)
    vocabulary = ["".join(rnd.choices("abcé漢", k=rnd.randint(1, 4))) for _ in range(60)] + ["A", "Z's", "x1y"]
    rows = [(" ".join(rnd.choices(vocabulary, k=rnd.randint(0, 60))), rnd.choice(["en", "de", None]), rnd.choice(["s", "t", None, ""]))
            for _ in range(120)]
    rows += [(None, "en", "empty"), (None, None, None), ("only here", "xx", "s"), ("", "xx", "t"), ("a" * 9000, "en", "s")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    clashing = docs.select("*", *(F.lit("x").alias(c) for c in ("place", "term", "value", "range", "edges")))
    got = divergence.source_divergence(clashing)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, got.collect())) == by_sql(docs)


def test_source_differences_without_documents(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(none).count() == 0


def test_shares_keep_every_digit():
    times = np.array([0, 7, 10 ** 13])
    whole = 10 ** 13 + 7
    want = [1 + 10 ** 9 * (int(t) + 1) // (whole + 3) for t in times]
    assert divergence.shares(times, whole, 3).tolist() == want


def whitened_by_hand(vectors, most):
    x = np.floor(64 * vectors) + 1_000_000
    different = np.unique(x, axis=0)
    mean = different.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(different.T, bias=True))
    first = np.argsort(-values)[:most]
    return (x - mean) @ directions[:, first] / np.sqrt(values[first]), values[first] / values.sum()


def test_whitening_matches_a_full_decomposition(spark):
    rnd = np.random.default_rng(3)
    vectors = rnd.standard_normal((300, 9)) @ rnd.standard_normal((9, 9))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(i, vectors[0].tolist()) for i in range(300, 400)]
    odd = [(500, None), (501, [None] + [0.0] * 8), (502, [float("nan")] * 9), (503, [float("inf")] * 9)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("n", F.lit("x"))
    got = whitening.whitened_vectors(table.repartition(5), most_components=4).toPandas()
    places = got.pivot(index="vec_id", columns="component", values="whitened")
    want, explained = whitened_by_hand(np.array([v for _, v in rows]), 4)
    signs = np.sign((places.to_numpy() * want).sum(axis=0))
    assert places.index.tolist() == [i for i, _ in rows]
    np.testing.assert_allclose(places.to_numpy() * signs, want, atol=1e-9)
    np.testing.assert_allclose(got.explained[:4], explained, rtol=1e-9)
    assert got.identity_error.max() < 1e-9 and set(got.n) == {300}
    x = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in vectors]
    sums = [sum(column) for column in zip(*x)]
    exact = {i: sum((300 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    assert {r.vec_id: r.deviation for r in got.itertuples() if r.vec_id < 300} == exact


def test_whitening_finds_equally_strong_components(spark):
    corners = [(i, [float(i == k) - float(i == k + 4) for k in range(4)]) for i in range(8)]
    got = whitening.whitened_vectors(spark.createDataFrame(corners, "vec_id long, embedding array<float>")).toPandas()
    assert got.component.max() == 4 and got.identity_error.max() < 1e-9
    np.testing.assert_allclose(got.explained, 0.25)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [2.0, 3.0]), (2, [2.0, 3.0]), (None, [2.0, 3.0])]])
def test_vectors_that_do_not_differ_have_no_components(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.whitened_vectors(table).count() == 0


def test_short_and_huge_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0]), (3, [1e300, 5.0]), (4, [0.0, 3.0])]
    got = whitening.whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    first = got[got.component == 1].set_index("vec_id")
    assert first.whitened[1] == first.whitened[2] and first.deviation.isna()[3]


def test_quality_of_held_out_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    scores = quality.document_quality(spark, folder).toPandas()
    labels = spark.read.parquet(folder + "/labels.parquet").dropna().toPandas()
    assert len(scores) == spark.read.parquet(folder + "/documents.parquet").count()
    unseen = scores[scores.held_out].merge(labels, on="doc_id")
    good, bad = (unseen.score[unseen.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    assert ((unseen.predicted == unseen.quality).mean()) > 0.95


def test_quality_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "word " * 100_000), (5, "漢字 é \x00 \x7f"), (None, "no id"), (1, "again"), (6, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("statistics", F.lit("x"))
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (4, 1), (5, 7), (99, 1), (None, 1)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    unlearned = quality.learn_quality(docs, labels.limit(0))
    assert {r["score"] for r in quality.score_quality(docs, unlearned).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_trees_walk_like_nested_questions():
    rnd = np.random.default_rng(4)
    x = rnd.random((500, 3))
    labels = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(int)
    model = quality.grow_trees(x, labels, n_trees=30, depth=3)

    def walk(row):
        total = model.start
        for features, limits, values in zip(model.features, model.limits, model.values):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > limits[node] else 1)
            total += values[node - len(features)]
        return 1 / (1 + np.exp(-total))

    scores = model.scores(x)
    np.testing.assert_allclose(scores, [walk(row) for row in x])
    assert ((scores >= 0.5) == labels).mean() > 0.97
