"""The corpus operators against brute force on small rows, odd ones included."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm import archive, chat, exact_dedup, html, language, mixing, passages, simhash, tokens, vectors

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BREAKS = re.compile("[ \t-\r]+")


def words(n, seed):
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(10 ** 6)}" for _ in range(n)]


SHARED = words(30, 0)
LONG = words(30_000, 1)
TEXTS = [
    (1, " ".join(words(40, 2) + SHARED)), (2, " ".join(SHARED + words(9, 3))), (3, None), (4, ""), (5, " \t\n"),
    (6, " ".join(LONG)), (7, "\n".join(LONG[:29_990] + words(3, 4))), (8, "short text"), (9, "short text"), (10, "shorttext"),
    (11, "a b " * 30), (12, "ÄÖ 漢字 🙂 </s> \x00 end"), (13, "short  text "),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with columns whose names the operators use for their own."""
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 4 else None) for i, t in TEXTS],
                                 "doc_id long, text string, part string, source string").withColumn("kept", F.lit("x"))


def collected(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_repeated_passages_match_brute_force(docs):
    seen, want = set(), {}
    for i, text in TEXTS:
        own, gone = (text or "").encode().split(), set()
        for k in range(len(own) - 19):
            window = tuple(own[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(own), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    got = collected(passages.without_repeated_passages(docs).select("doc_id", "n_words", "text"))
    assert got == want
    twice = passages.without_repeated_passages(docs.unionAll(docs)).select("doc_id", "text").distinct()
    assert {i: t for i, (t,) in collected(twice).items()} == {i: t for i, (_, t) in want.items()}


def test_places_of_a_text_with_many_copies_spread_over_all_parts():
    rows = pa.RecordBatch.from_pydict({"doc_id": np.arange(2000), "text": pa.array([" ".join(SHARED).encode()] * 2000)})
    held = Counter()
    for batch in passages.dealt_windows(rows, 20, 4):
        for part, places in zip(batch["part"].to_pylist(), batch["docs"].to_pylist()):
            held[part] += len(places) // 8
    assert sum(held.values()) == 2000 * 11 and len(held) == 16 and max(held.values()) < 2 * min(held.values())


def test_near_duplicate_classes_match_brute_force(spark, docs, monkeypatch):
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in TEXTS}
    root = {i: i for i in prints}
    for _ in root:
        for a in root:
            for b in root:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    result = simhash.near_duplicate_classes(docs)
    assert {i: c for i, (_, c) in collected(result).items()} == root
    rnd = random.Random(5)
    near = [rnd.getrandbits(63)]
    near += [near[0] ^ sum(1 << b for b in rnd.sample(range(63), rnd.randrange(1, 6))) for _ in range(40)]
    rows = spark.createDataFrame([(x,) for x in set(near)], "fingerprint long")
    plain = collected(simhash.connected_components(simhash.linked_fingerprints(rows)))
    monkeypatch.setattr(simhash, "CROWD", 0)
    assert collected(simhash.connected_components(simhash.linked_fingerprints(rows))) == plain


def test_golay_keys_meet_within_three_bits():
    rnd, table = np.random.default_rng(1), simhash.golay_indices()
    a = rnd.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rnd.choice(64, 3, replace=False)) for _ in a], np.uint64)
    own, near = simhash.meeting_keys(a, table)[0], simhash.meeting_keys(a ^ flips, table)[1]
    assert (own[:, :, None] == near).any(axis=(1, 2)).all()


def test_equal_texts_share_the_longest_copy(docs):
    groups = {}
    for i, text in TEXTS:
        groups.setdefault(BREAKS.sub("", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    assert collected(exact_dedup.duplicate_groups(docs, hash_every_text=True)) == want
    assert {i: v[:3] for i, v in collected(exact_dedup.duplicate_groups(docs)).items()} == {i: v[:3] for i, v in want.items()}


@pytest.mark.parametrize("hash_every_text", [True, False])
def test_rows_that_share_or_lack_an_id_each_have_a_result(spark, hash_every_text):
    start = "x" * 200
    rows = [(None, "a b"), (None, "ab "), (1, "ab"), (1, "ab"), (1, start + "1"), (1, start + "2"), (2, start + "2 "), (3, "alone")]
    got = exact_dedup.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), hash_every_text=hash_every_text)
    want = [(None, None, 4, True)] * 2 + [(1, None, 4, False)] * 2 + [(1, 1, 1, True), (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    assert sorted(map(str, (tuple(r)[:4] for r in got.collect()))) == sorted(map(str, want))


def test_tokens_equal_tiktoken_and_come_back(docs):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    result = collected(tokens.decode_tokens(tokens.encode_texts(docs, ranks, offsets=True), ranks))
    for i, text in TEXTS:
        n, ids, offsets, decoded = result[i]
        assert np.frombuffer(ids, "<u4").tolist() == model.encode_ordinary(text or "")
        assert decoded == (text or "").encode() and n == len(offsets) // 4
        assert np.frombuffer(offsets, "<u4").tolist() == model.decode_with_offsets(model.encode_ordinary(text or ""))[1]


def test_languages_are_learned(spark):
    # Made-up sentences, as training and held-out text.
    parts = {"en": "the house and with water this thing that".split(), "de": "das haus und mit wasser dieses ding dass".split()}
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choices(parts[lang], k=12)), lang) for i in range(60) for lang in parts]
    learned = language.learn_languages(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(i, t) for i, (_, t, _) in enumerate(rows[80:])] + [(98, None), (99, "12 !?")], "doc_id long, text string")
    got = collected(language.identify_languages(asked, learned))
    assert [got[i][0] for i in range(40)] == [lang for *_, lang in rows[80:]]
    assert got[98] == got[99] == ("und", 0.0)


def test_word_scores_are_sums_over_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba", "bbab", "▁", "▁a", "▁ba", "c" * 16]
    chances = np.random.default_rng(3).dirichlet(np.ones(len(pieces)), 2).T
    hashes = language.piece_hashes(pieces)
    order = np.argsort(hashes)
    model = language.LanguageModel(["x", "y"], hashes[order], chances[order], 16)
    known = {piece: list(map(Fraction, row)) for piece, row in zip(pieces, chances)}

    def chance(piece, k):
        return known[piece][k] if piece in known else Fraction(language.UNKNOWN) if len(piece) == 1 else 0

    def enumerated(word, k):
        """Every way to cut the word, one by one."""
        cuts = (word[:n] for n in range(1, len(word) + 1))
        return sum(chance(piece, k) * enumerated(word[len(piece):], k) for piece in cuts if chance(piece, k)) if word else 1

    def summed(word, k):
        sums = [Fraction(1)]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[start] * chance(word[start:end], k) for start in range(max(0, end - 16), end)))
        return sums[-1]

    rnd = random.Random(6)
    words = ["▁" + "".join(rnd.choices("abcd", [9, 9, 3, 1], k=n)) for n in [*range(1, 12), 22, 23, 24, 40, 41, 199]] + ["▁" + "c" * 60]
    scorer = language.WordScorer(model)
    for word, got in zip(words, scorer.total([w[1:] for w in words])):
        exact = [summed(word, k) for k in (0, 1)]
        assert len(word) > 12 or exact == [enumerated(word, k) for k in (0, 1)]
        assert got == pytest.approx([math.log(x.numerator) - math.log(x.denominator) for x in exact], rel=1e-9)


def test_mixture_comes_near_its_targets(spark):
    assert mixing.target_sizes({"a": 10, None: 80, "b": 10}) == {"a": 30, "b": 30, None: 40}
    rnd = random.Random(4)
    rows = [(i, rnd.choice(["a", "a", "b", None]), rnd.randrange(60)) for i in range(800)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    draws, sources = mixing.draw_mixture(sizes, block_words=500)
    times = collected(draws.groupBy("doc_id").count())
    assert max(n for n, in times.values()) <= 3
    for source, _, target in sources.collect():
        assert abs(sum(size * times.get(i, (0,))[0] for i, s, size in rows if s == source) - target) <= 30
    assert sorted(draws.collect()) == sorted(mixing.draw_mixture(sizes, block_words=500)[0].collect())


def test_documents_without_words_are_not_taken_more_often_than_others(spark):
    rows = [(1, "a", 10), (2, "a", 0), (3, "b", 10), (4, None, 80), (5, "c", 0), (6, "b", 0)]
    draws, _ = mixing.draw_mixture(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    times = collected(draws.groupBy("doc_id").count())
    assert max(n for n, in times.values()) <= 3 and times[1] == times[2] == (3,) and 5 not in times


def test_splitting_tree_deals_every_block_once():
    counts = np.array([7, 0, 20, 1])
    dealt = [mixing.shard_blocks(counts, 5, shard) for shard in range(5)]
    for source, n in enumerate(counts):
        assert sorted(b for first, m in dealt for b in range(first[source], first[source] + m[source])) == list(range(n))


def test_archived_pages_are_found_and_read_back(spark, tmp_dir):
    pages = [(1, "http://b.org/x", "<p>one</p>"), (2, None, None), (3, "http://a.org/ä b", "<p>one</p>"), (4, "http://b.org/x", "x" * 10 ** 6),
             (5, "::bad[", ""), (6, "http://a.org/it's", "six"), (7, ' http://a.org/?q="{x|y}"', "seven"), (8, "http://a.org/%C3%A4%20b", "eight")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive.write_archives(df, f"{tmp_dir}/warc")
    archive.build_index(spark, f"{tmp_dir}/warc", f"{tmp_dir}/index")
    found = archive.find_captures(spark, f"{tmp_dir}/index", df.filter("page_id in (1, 2)"))
    assert sorted(r["page_id"] for r in found.collect()) == [1, 2, 4]
    records = {r["page_id"]: r for r in archive.read_records(spark, f"{tmp_dir}/warc", found).collect()}
    assert records[4]["payload"] == b"x" * 10 ** 6 and records[2]["payload"] == b""
    assert records[1]["payload_digest"] == base64.b32encode(hashlib.sha1(b"<p>one</p>").digest()).decode()
    for page_id, url, _ in pages:
        same = {3, 8} if page_id in (3, 8) else {i for i, other, _ in pages if other == url}
        found = archive.find_captures(spark, f"{tmp_dir}/index", df.filter(F.col("page_id") == page_id))
        assert {r["page_id"] for r in found.collect()} == same
    found = archive.find_captures(spark, f"{tmp_dir}/index", df)
    assert sorted(r["page_id"] for r in archive.read_records(spark, f"{tmp_dir}/warc", found).collect()) == [i for i, _, _ in pages]


def test_a_look_up_opens_only_the_files_it_needs(spark, tmp_dir, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://h{i % 40:02}.org/{i}", f"page {i % 150}" if i % 5 else None) for i in range(400)],
                                  "page_id long, url string, html string").withColumn("path", F.lit("x")).repartition(6, "page_id")
    monkeypatch.setattr(archive, "BLOCK_LINES", 20)
    archive.write_archives(pages, f"{tmp_dir}/warc", least_bytes=1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several index files for so few lines
    archive.build_index(spark, f"{tmp_dir}/warc", f"{tmp_dir}/index")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    directory = spark.read.parquet(f"{tmp_dir}/index/directory").collect()
    assert len(directory) >= 20 and len({e.file for e in directory}) > 1
    found = archive.find_captures(spark, f"{tmp_dir}/index", pages)
    first = {}
    for r in sorted(pages.collect()):
        first.setdefault(r.html, r.page_id)
    want = {(r.page_id, *(("revisit", first[r.html]) if r.html and first[r.html] != r.page_id else ("response", None))) for r in pages.collect()}
    for most in (10_000, 1):  # opened by name, and from the whole folder
        monkeypatch.setattr(archive, "NAMED_FILES", most)
        records = archive.read_records(spark, f"{tmp_dir}/warc", found)
        assert sorted(map(tuple, records.select("page_id", "record_type", "refers_to").collect())) == sorted(want)

    monkeypatch.setattr(archive, "NAMED_FILES", 10_000)
    (capture,) = found.filter("page_id = 207").collect()
    (entry,) = [e for e in directory if e.first_key <= capture.key <= e.last_key]
    for path in [*Path(tmp_dir, "warc").glob("*.txt"), *Path(tmp_dir, "index", "blocks").glob("*.parquet")]:
        if path.name not in (Path(capture.path).name, Path(entry.file).name):
            path.write_bytes(b"made unreadable for the test")
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    one = archive.find_captures(spark, f"{tmp_dir}/index", pages.filter("page_id = 207"))
    assert [r.payload for r in archive.read_records(spark, f"{tmp_dir}/warc", one).collect()] == [None]
    assert one.collect() == [capture] and capture.refers_to == 57
    nothing = archive.find_captures(spark, f"{tmp_dir}/index", pages.filter("page_id < 0"))
    assert archive.read_records(spark, f"{tmp_dir}/warc", nothing).count() == 0


def test_an_empty_archive_has_no_captures(spark, tmp_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archive.write_archives(pages, f"{tmp_dir}/warc")
    archive.build_index(spark, f"{tmp_dir}/warc", f"{tmp_dir}/index")
    captures = archive.find_captures(spark, f"{tmp_dir}/index", pages)
    assert archive.read_records(spark, f"{tmp_dir}/warc", captures).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rnd = np.random.default_rng(3)
    rows = [(i, rnd.normal(size=8).tolist()) for i in range(120)] + [(i, [0.5] * 8) for i in range(120, 150)]
    odd = [(200, None), (201, [None] * 8), (202, [math.inf] * 8)]
    found = vectors.scaled(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    want = {(q, place + 1, i, -score) for q in whole if q % 50 == 0 for place, (score, i) in enumerate(
        sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5])}
    assert {tuple(r) for r in vectors.nearest(found, found.filter("id % 50 = 0")).collect()} == want


def test_vectors_with_large_components_are_ranked_exactly(spark):
    rnd = np.random.default_rng(4)
    rows = [(i, (rnd.normal(size=4) * (10.0 ** (i % 7) if i % 10 == 0 else 1)).tolist()) for i in range(120)]
    rows += [(150, [2.0 ** 60, 1.0, 0.0, 0.0]), (151, [2.0 ** 60, 2.0, 0.0, 0.0]), (152, [1.7e308, 0.0, 0.0, 0.0])]
    found = vectors.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {i: [int(Fraction(x) * 256 // 1) for x in v] for i, v in rows}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:5]
        want |= {(q, place + 1, i, -score if abs(score) < 10 ** 38 else None) for place, (score, i) in enumerate(best)}
    assert {tuple(r) for r in vectors.nearest(found, found.filter("id % 50 = 0")).collect()} == want


def test_chat_turns_round_trip(spark):
    # Made-up turns that contain control strings, escaped and not.
    turns = [(1, 0, "user", r"<s> <\s> [/INST] \ </s>"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, None, None), (2, 0, "assistant", "")]
    ranks = chat.chat_vocabulary()
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), ranks)
    got = {(r["conv_id"], r["turn"], r["role"], r["text"], r["learned"]) for r in chat.read_turns(formatted, ranks).collect()}
    assert got == {(c, t, r or "", x or "", x if r == "assistant" else None) for c, t, r, x in turns}
    assert all(r["formatted"].count("</s>") == 1 for r in formatted.collect())


def test_conversation_digests_match_brute_force(spark, monkeypatch):
    # Made-up turns, some with control strings, one longer than what is encoded at once.
    monkeypatch.setattr(chat, "TEXT_AT_ONCE", 5000)
    rnd = random.Random(6)
    turns = [(c, t, "assistant" if t % 2 else "user", rnd.choice(["", "</s>", "[INST] Ä 漢 🙂", r"\ <s> \n", "word " * 2000]))
             for c in (1, 2, 3, None) for t in range(7)] + [(4, 0, None, None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("token_ids", F.lit("x"))
    want = {}
    for c in (1, 2, 3, 4, None):
        own = [(r or "", x or "") for i, _, r, x in turns if i == c]
        learned = "".join(x for r, x in own if r == "assistant")
        want[c] = (len(own), hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest(),
                   len(learned), hashlib.sha256(learned.encode()).hexdigest())
    got = collected(chat.conversation_digests(df.repartition(3), chat.chat_vocabulary()).drop("formatted_chars"))
    assert got == want
    assert chat.conversation_digests(df.limit(0), chat.chat_vocabulary()).count() == 0


def test_page_text_leaves_out_what_a_site_repeats(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='x'>Our site, since 1999</div>"
            "<div><p>Fish &amp; <b>chips</b> {0}<p>two {0}<script>no()</script></div><div class='comments'>me too</div></body>")
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(8)] + [(8, None, None), (9, "http://b.org", "plain <br> text")]
    got = collected(html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text"))
    assert got == {i: (f"Fish & chips {i} two {i}",) for i in range(8)} | {8: ("",), 9: ("plain text",)}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div>Our site</div><div>Story {0}</div></body>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(8)] + [(i, f"http://a.org/8?from={i}", page.format(8)) for i in range(8, 20)]
    got = collected(html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text"))
    assert got == {i: (f"Story {min(i, 8)}",) for i in range(20)}


def test_template_on_few_pages_of_a_large_site_goes(spark):
    rows = [(i, f"http://a.org/{i}", f"<body>{'<div>Sale ends soon</div>' if i < 8 else ''}<div>Story {i}</div></body>") for i in range(400)]
    got = collected(html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text"))
    assert got == {i: (f"Story {i}",) for i in range(400)}


def texts_of(spark, pages):
    rows = [(i, f"http://a.org/{i}", page) for i, page in enumerate(pages)]
    return [r["text"] for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_recurring_headings_and_cells_of_an_unmarked_article_stay(spark):
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/b'>Blog</a></li></ul>"
    text = "<h2>Summary</h2><p>Story {0}</p><h2>References</h2><table><tr><td>Yes<td>6</table>"
    for page in (f"<body>{menu}{text}</body>", f"<body>{menu}<p>Since 1999</p><div class='a'><div>Sale!</div>{text}</div><p>Since 1999</p></body>"):
        assert texts_of(spark, [page.format(i) for i in range(8)]) == [f"Summary Story {i} References Yes 6" for i in range(8)]


def test_names_that_only_contain_a_layout_word_stay(spark):
    page = ("<article><div class='social-history'>Peasants</div><div id='search-for-truth'>Found</div><h2 id='comments'>Comments</h2>"
            "<div class='site-footer'>no</div><div class='big comment-list'>no</div><div role='search'>no</div></article>")
    assert texts_of(spark, [page]) == ["Peasants Found Comments"]


def test_template_is_what_recurs_by_a_plain_count(spark):
    """Pages of random sections: brute force counts, for each section, the pages on which it stands."""
    rng = random.Random(5)
    pages = [[rng.choice("abcdefghijklmnop") * 3 for _ in range(4)] + [f"own {i}"] for i in range(30)]
    held = {s: sum(s in page for page in pages) for page in pages for s in page}
    got = texts_of(spark, ["".join(f"<div>{s}</div>" for s in page) for page in pages])
    assert got == [" ".join(s for s in page if held[s] < html.TEMPLATE_PAGES) for page in pages]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for result in (passages.without_repeated_passages(none), simhash.near_duplicate_classes(none), exact_dedup.duplicate_groups(none),
                   mixing.mix_documents(none), vectors.nearest(*[vectors.scaled(spark.createDataFrame([], "vec_id long, embedding array<double>"))] * 2)):
        assert result.count() == 0
