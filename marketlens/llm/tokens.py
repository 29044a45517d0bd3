"""Byte-level BPE encoding and decoding of whole texts.

Vocabularies come as rank files, as tiktoken reads them.  Their byte strings are written with one
character per byte, which is how the tokenizers library holds a byte-level vocabulary.
Token offsets follow from the lengths of the tokens' bytes; they count characters, and a
token that holds a part of a character begins where that character does.

Merges never cross the pieces into which the split pattern cuts a text, so each task
encodes a piece once and keeps its ids for the texts that follow.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from marketlens.llm.common import map_arrow, read_documents, slices
from marketlens.llm.language import vocabulary_file

#: Bytes of text encoded at once.
TEXT_AT_ONCE = 2 << 20
#: Pieces whose ids a task remembers.
REMEMBERED = 250_000
#: Contractions, words, numbers and signs, each with the space before them, and white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it prints, else the next one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ids."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without a gap")
    return sorted(ranks, key=ranks.get)


@lru_cache(maxsize=2)
def tokenizer(tokens: tuple[bytes, ...]) -> Tokenizer:
    """A tokenizer for single pieces that merges as the ranks say: of all neighbours whose joint
    bytes are a token, those with the lowest rank first."""
    chars = byte_characters()
    spelled = ["".join(chars[b] for b in token) for token in tokens]
    ids = {token: i for i, token in enumerate(spelled)}
    merges = [(token[:i], token[i:]) for token in spelled for i in range(1, len(token))
              if token[:i] in ids and token[i:] in ids]
    made = Tokenizer(models.BPE(ids, merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return made


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of the pieces."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self.tokenizer = tokenizer(tokens)
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        cut = [PIECES.findall(text) for text in texts]
        pieces = set().union(*cut)
        new = pieces - self.ids.keys()
        if len(self.ids) + len(new) > REMEMBERED:
            self.ids.clear()
            new = pieces
        new = list(new)
        for i in range(0, len(new), 10_000):
            some = new[i:i + 10_000]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.ids.update((piece, np.array(e.ids, "<u4").tobytes()) for piece, e in zip(some, encoded))
        return [b"".join(map(self.ids.__getitem__, c)) for c in cut]


def character_starts(text: bytes, lengths: np.ndarray) -> np.ndarray:
    """For tokens of so many bytes in turn, the character of the text in which each begins."""
    before = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
    return before[np.cumsum(lengths) - lengths]


def encode_texts(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text",
                 offsets: bool = False) -> DataFrame:
    """``doc_id, n_tokens, token_ids, offsets`` per row.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit numbers.  ``offsets``, on request
    (else null), holds in the same form the character at which each token begins.  A null text is
    empty and has no tokens.  Control strings in a text are ordinary text.  Other columns of ``docs``
    are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tokens))
    made: list[PieceEncoder] = []

    def batch(rows):
        if not made:
            made.append(PieceEncoder(shared.value))
        encoder = made[0]
        sizes = np.fromiter(map(len, shared.value), np.int64, len(shared.value)) if offsets else None
        for part in slices(rows, [len(x.as_buffer() or b"") for x in rows["text"]], TEXT_AT_ONCE):
            texts = part["text"].to_pylist()
            ids = encoder.encode(texts)
            places = [character_starts(t.encode(), sizes[np.frombuffer(i, "<u4")]).astype("<u4").tobytes()
                      if offsets else None for t, i in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(places, pa.binary())],
                ["doc_id", "n_tokens", "token_ids", "offsets"])

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_arrow(slim, batch, "doc_id long, n_tokens long, token_ids binary, offsets binary")


def decode_tokens(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes that their tokens stand for.

    Bytes are joined before anything reads them as characters, so that characters split
    between tokens come back whole.  Ids outside the vocabulary raise an IndexError.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(tokens))

    def batch(rows):
        table = shared.value
        for part in slices(rows, [len(x.as_buffer() or b"") for x in rows["token_ids"]], 2 * TEXT_AT_ONCE):
            decoded = [b"".join([table[i] for i in np.frombuffer(x or b"", "<u4").tolist()])
                       for x in part["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], [*part.schema.names, "decoded"])

    return map_arrow(encoded, batch, "doc_id long, n_tokens long, token_ids binary, offsets binary, decoded binary")


def round_trips(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    return decode_tokens(encode_texts(docs, tokens), tokens).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and hashes of ids and of decoded bytes."""
    return round_trips(read_documents(spark, tables_dir),
                       read_ranks(vocabulary_file(None, "byte_bpe_multi_50k.tiktoken")))
