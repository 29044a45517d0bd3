"""Language identification by unigram piece models summed over all segmentations.

Each language has a probability for every piece of one fixed public subword vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, which the forward
algorithm computes from left to right; a text's is the product over its words.  Pieces never
cross words, so a task scores each distinct word once, many words at a time.
"""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import map_arrow, read_documents, slices

#: Words up to this many characters are scored together with others of their length, longer ones each alone.
SHORT = 24
#: Characters of a long word whose pieces are looked up at once.
STRETCH = 4096
#: Probability of a character that no piece covers, the same in every language.
UNKNOWN = 1e-9
TEXT_AT_ONCE = 4 << 20
#: Words whose scores a task remembers.
REMEMBERED = 300_000
UNDETERMINED = "und"
WORD_START = "▁"
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """Languages, the sorted hashes of the pieces, each piece's probability per language, and the longest piece's length."""
    languages: list[str]
    hashes: np.ndarray
    probabilities: np.ndarray
    longest: int


def vocabulary_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_hashes(pieces: list[str]) -> np.ndarray:
    hashes = np.zeros(len(pieces), np.uint64)
    for i, piece in enumerate(pieces):
        h = 0
        for char in piece:
            h = (h * int(HASH_BASE) + ord(char)) & 0xFFFFFFFFFFFFFFFF
        hashes[i] = h
    return hashes


def forward_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """``(word, language)``: the log of each word's probability over all its segmentations."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    scores = np.empty((len(words), len(model.languages)))
    seen = np.zeros(1 << 22, bool)
    seen[model.hashes >> np.uint64(42)] = True
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        chars = np.frombuffer("".join([words[r] for r in rows]).encode("utf-32-le", "surrogatepass"), "<u4")
        chars = chars.reshape(len(rows), length).T.astype(np.uint64)
        sums = np.zeros((length + 1, len(rows), len(model.languages)))
        sums[0] = 1
        for start in range(length):
            h = np.zeros(len(rows), np.uint64)
            for end in range(start + 1, length + 1):
                h = h * HASH_BASE + chars[end - 1]
                maybe = np.flatnonzero(seen[h >> np.uint64(42)])
                place = np.minimum(np.searchsorted(model.hashes, h[maybe]), len(model.hashes) - 1)
                found = model.hashes[place] == h[maybe]
                hit = maybe[found]
                sums[end, hit] += sums[start, hit] * model.probabilities[place[found]]
                if end == start + 1:
                    missing = np.ones(len(rows), bool)
                    missing[hit] = False
                    sums[end, missing] += sums[start, missing] * UNKNOWN
        scores[rows] = np.log(sums[length])
    return scores


def long_word_score(word: str, model: LanguageModel) -> np.ndarray:
    """The same for one word of any length.  The sums are brought back to about 1 every few characters, so that they
    don't vanish, and the logs of what they were divided by are added up."""
    chars = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    reach, languages = model.longest, len(model.languages)
    sums, score = np.zeros((reach, languages)), np.zeros(languages)
    sums[-1] = 1
    for first in range(0, len(chars), STRETCH):
        ends = np.arange(first, min(first + STRETCH, len(chars))) + 1
        # The probability of the piece that ends at each place, by its length, longest first.
        pieces = np.zeros((len(ends), reach, languages))
        h, power = np.zeros(len(ends), np.uint64), np.uint64(1)
        for length in range(1, reach + 1):
            rows = np.flatnonzero(ends >= length)
            h[rows] += chars[ends[rows] - length] * power
            power = np.uint64(int(power) * int(HASH_BASE) & 0xFFFFFFFFFFFFFFFF)
            place = np.minimum(np.searchsorted(model.hashes, h[rows]), len(model.hashes) - 1)
            found = model.hashes[place] == h[rows]
            pieces[rows[found], reach - length] = model.probabilities[place[found]]
            if length == 1:
                pieces[rows[~found], reach - 1] = UNKNOWN
        sums = np.concatenate([sums, np.zeros((len(ends), languages))])
        for i in range(len(ends)):
            if i % 16 == 0:
                largest = sums[i:i + reach].max(axis=0)
                sums[i:i + reach] /= largest
                score += np.log(largest)
            sums[i + reach] = (sums[i:i + reach] * pieces[i]).sum(axis=0)
        sums = sums[-reach:]
    return score + np.log(sums[-1])


class WordScorer:
    """Scores words and remembers them for the texts that follow."""

    def __init__(self, model: LanguageModel):
        self.model, self.places = model, {}
        self.scores = np.empty((0, len(model.languages)))

    def total(self, texts: list[str]) -> np.ndarray:
        """``(text, language)``: the sum of the scores of each text's words; every text has one."""
        cut = [text.lower().split() for text in texts]
        words = set().union(*cut)
        new = words - self.places.keys()
        if len(self.places) + len(new) > REMEMBERED:
            self.places, self.scores, new = {}, self.scores[:0], words
        if new := list(new):
            self.places.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            marked = [WORD_START + w for w in new]
            short = np.array([len(w) <= SHORT for w in marked])
            scores = np.empty((len(marked), len(self.model.languages)))
            scores[short] = forward_scores([w for w in marked if len(w) <= SHORT], self.model)
            for i in np.flatnonzero(~short):
                scores[i] = long_word_score(marked[i], self.model)
            self.scores = np.concatenate([self.scores, scores])
        places = np.fromiter((p for words in cut for p in map(self.places.__getitem__, words)), np.int64)
        starts = np.cumsum([0, *map(len, cut[:-1])])
        return np.add.reduceat(self.scores[places], starts, axis=0)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    vocabulary: str | None = None, rows_per_language: int = 2000) -> LanguageModel:
    """Piece probabilities per language from about ``rows_per_language`` rows of each (all, if fewer),
    chosen by a hash of their text.

    Pieces are counted as the vocabulary's own tokenizer cuts the words, plus a small
    constant.  Rows without a text or a language are left out.  What comes to
    the driver is one number per language and piece.
    """
    with open(vocabulary or vocabulary_file(None, "piece_bpe_32k.model"), "rb") as f:
        proto = f.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
    pieces = [processor.id_to_piece(i) for i in range(len(processor))]

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if languages:
        shares = F.create_map(*[F.lit(x) for lang in languages
                                for x in (lang, min(1.0, rows_per_language / sizes[lang]))])
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(shares, F.col("lang")) * (1 << 20))

    def counted(batch):
        cutter = sentencepiece.SentencePieceProcessor(model_proto=proto)
        words: dict[str, Counter] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            words.setdefault(lang, Counter()).update(text.lower().split())
        for lang, times in words.items():
            cut = cutter.encode(list(times), num_threads=1)
            times = np.repeat(np.fromiter(times.values(), np.int64), list(map(len, cut)))
            numbers = np.bincount(np.fromiter(chain.from_iterable(cut), np.int64), times, len(pieces)).astype(np.int64)
            used = np.flatnonzero(numbers)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(used), pa.string()), "piece": used, "n": numbers[used]})

    counts = np.full((len(pieces), len(languages)), 0.1)
    for r in map_arrow(rows, counted, "lang string, piece long, n long").groupBy("lang", "piece").agg(
            F.sum("n").alias("n")).toLocalIterator():
        counts[r["piece"], languages.index(r["lang"])] += r["n"]
    hashes = piece_hashes(pieces)
    order = np.argsort(hashes)
    return LanguageModel(languages, hashes[order], (counts / counts.sum(axis=0))[order], max(map(len, pieces)))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` per row: the likeliest language and its share of the likelihood.

    A text that is null or has no letter is ``und`` with score 0, as is every text when the model
    has no language.  Of equally likely languages the first by name is taken.  Other columns
    of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letter = regex.compile(r"\p{L}")
    scorers: list[WordScorer] = []

    def batch(rows):
        learned = shared.value
        if not scorers:
            scorers.append(WordScorer(learned))
        scorer = scorers[0]
        for part in slices(rows, [len(x.as_buffer() or b"") for x in rows["text"]], TEXT_AT_ONCE):
            texts = part["text"].to_pylist()
            known = [i for i, t in enumerate(texts) if t and letter.search(t)] if learned.languages else []
            labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if known:
                total = scorer.total([texts[i] for i in known])
                best = total.argmax(axis=1)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                for i, b in zip(known, best):
                    labels[i] = learned.languages[b]
                scores[known] = share
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(labels, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_arrow(slim, batch, "doc_id long, lang_pred string, score double")


def held_out(id_column: Column) -> Column:
    """The quarter of the documents that is never learned from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, tables_dir)
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
