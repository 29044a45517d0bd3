"""From raw documents to a mixed, tokenised training corpus.

Each stage takes the documents that the one before has kept and returns those it keeps, with
all their columns; the last returns token ids.  ``run`` applies them in turn and writes each
stage's result to the shared folder, so that a lost executor costs no more than one stage.
Ids may repeat or lack: each stage decides on rows, by a key that it gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import exact_dedup, language, mixing, simhash, tokens
from marketlens.llm.common import saved
from marketlens.session import scratch_path

#: Share of the likelihood below which no language is taken to be recognised.
LEAST_SCORE = 0.3


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Saved, so that a row's key stays the same."""
    return saved(docs.withColumn("row_key", F.monotonically_increasing_id()))


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row key is not among the rejected ones."""
    return keyed.join(rejected.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").drop("row_key")


def recognise_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised.  If none is labelled, those without a letter."""
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike("\\p{L}"))
    keyed = _with_row_key(docs)
    found = language.identify_languages(keyed, model, id_col="row_key")
    return _without(keyed, found.filter((F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < LEAST_SCORE)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    keyed = _with_row_key(docs)
    return _without(keyed, exact_dedup.duplicate_groups(keyed, id_col="row_key", hash_every_text=True).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    keyed = _with_row_key(docs)
    return _without(keyed, simhash.near_duplicate_classes(keyed, id_col="row_key").filter("doc_id != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for, in mixed order."""
    return mixing.mix_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; ``token_ids`` holds little-endian unsigned 32-bit numbers."""
    vocabulary = tokens.read_ranks(language.vocabulary_file(None, "byte_bpe_multi_50k.tiktoken"))
    return tokens.encode_texts(docs, vocabulary).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("recognise language", recognise_language),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of ``sf_dir`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = f"{scratch_path(spark, name.replace(' ', '-'))}/documents"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
