"""Chat formatting at the level of tokens.

A turn is written as ``<s>role[INST]text</s>``, or ``<s>role[/INST]text</s>`` if its text is to be learned.
The four control strings are reserved ids beyond the vocabulary.  Roles and texts are encoded on their
own and the reserved ids put between them, so that nothing a text says can become a control token.  In the
written form control strings that occur in a text get a backslash after their first character,
which reading takes away again.  The loss mask is a prefix sum: one up where a learned text
begins, one down where it ends.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import map_arrow, slices
from marketlens.llm.language import vocabulary_file
from marketlens.llm.tokens import TEXT_AT_ONCE, PieceEncoder, read_ranks

OPEN, CLOSE, TEXT, LEARNED_TEXT = CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
LEARNED_ROLES = ("assistant",)
#: A control string as it stands or escaped any number of times, and one escaped at least once.
PLAIN = re.compile(r"(<(?=\\*/?s>)|\[(?=\\*/?INST\]))")
ESCAPED = re.compile(r"(<(?=\\+/?s>)|\[(?=\\+/?INST\]))\\")


def escape(text: str) -> str:
    """The text with a backslash more in all that reads like a control string, escaped or not."""
    return PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def _bytes(rows: pa.RecordBatch, *columns: str) -> list[int]:
    return sum(pc.binary_length(rows[c]).fill_null(0).to_numpy(zero_copy_only=False) for c in columns).tolist()


def format_turns(conversations: DataFrame, tokens: list[bytes], conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text", learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """``conv_id, turn, token_ids, loss_mask, formatted``: one row per turn, whose conversation is its turns
    in order.

    ``token_ids`` are little-endian unsigned 32-bit numbers, those of the control strings in the
    order of ``CONTROLS`` after the vocabulary's; ``loss_mask`` has one byte per token.  Null roles and
    texts are empty.  Other columns are not read.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(tuple(tokens))
    encoders: list[PieceEncoder] = []

    def batch(rows):
        if not encoders:
            encoders.append(PieceEncoder(shared.value))
        control = {c: np.array([len(shared.value) + i], "<u4").tobytes() for i, c in enumerate(CONTROLS)}
        for part in slices(rows, _bytes(rows, "role", "text"), TEXT_AT_ONCE):
            roles, texts = ([escape(x or "") for x in part[c].to_pylist()] for c in ("role", "text"))
            learned = [role in learned_roles for role in part["role"].to_pylist()]
            marks = [LEARNED_TEXT if x else TEXT for x in learned]
            encoded = encoders[0].encode(roles + texts)
            role_ids, text_ids = encoded[:len(roles)], encoded[len(roles):]
            ids = [b"".join([control[OPEN], r, control[m], t, control[CLOSE]]) for r, m, t in zip(role_ids, marks, text_ids)]

            lengths = np.array([len(i) // 4 for i in ids])
            ends = np.cumsum(lengths)
            steps = np.zeros(ends[-1] + 1, np.int8)
            closing = ends - 1
            opening = closing - np.array([len(t) // 4 for t in text_ids])
            np.add.at(steps, opening[learned], 1)
            np.add.at(steps, closing[learned], -1)
            mask = np.cumsum(steps, dtype=np.int8)
            written = [f"{OPEN}{r}{m}{t}{CLOSE}" for r, m, t in zip(roles, marks, texts)]
            yield pa.RecordBatch.from_arrays(
                [part["conv_id"], part["turn"], pa.array(ids, pa.binary()),
                 pa.array([mask[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary()), pa.array(written, pa.string())],
                ["conv_id", "turn", "token_ids", "loss_mask", "formatted"])

    slim = conversations.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                                F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return map_arrow(slim, batch, "conv_id long, turn long, token_ids binary, loss_mask binary, formatted string")


def read_turns(formatted: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``conv_id, turn, role, text, learned, formatted_chars``: the turns that the token ids hold, and the text
    under the loss mask (null where the mask is empty)."""
    shared = formatted.sparkSession.sparkContext.broadcast(tuple(tokens))

    def batch(rows):
        table = shared.value
        plain = lambda ids: unescape(b"".join([table[i] for i in ids.tolist()]).decode("utf-8"))
        for part in slices(rows, _bytes(rows, "token_ids"), 2 * TEXT_AT_ONCE):
            out = []
            for ids, mask in zip(part["token_ids"].to_pylist(), part["loss_mask"].to_pylist()):
                ids, mask = np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.int8) > 0
                opened, marked, closed = np.flatnonzero(ids >= len(table))
                assert opened == 0 and closed == len(ids) - 1, "a turn is one opened and closed run of tokens"
                learned = ids[marked] == len(table) + CONTROLS.index(LEARNED_TEXT)
                out.append((plain(ids[1:marked]), plain(ids[marked + 1:closed]), plain(ids[mask]) if learned else None))
            role, text, learned = zip(*out)
            yield pa.RecordBatch.from_arrays([part["conv_id"], part["turn"], *(pa.array(x, pa.string()) for x in (role, text, learned)),
                                              part["formatted_chars"]],
                                             ["conv_id", "turn", "role", "text", "learned", "formatted_chars"])

    slim = formatted.select("conv_id", "turn", "token_ids", "loss_mask", F.length("formatted").cast("long").alias("formatted_chars"))
    return map_arrow(slim, batch, "conv_id long, turn long, role string, text string, learned string, formatted_chars long")


def conversation_digests(conversations: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Format all conversations, read them back, and return per conversation its number of turns and the
    sizes and hashes of all turns and of the learned texts.

    Turns with equal numbers follow each other by role, then text.  Rows without a conversation id are
    one conversation.  Turns stream through a task in order, so that it never holds a whole conversation.
    """
    turns = read_turns(format_turns(conversations, tokens), tokens)

    def digests(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, role, text, learned, chars in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "role", "text", "learned", "formatted_chars"))):
                if state is None or conv_id != current:
                    done += [(current, state)] if state else []
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned or "")
                state[3].update((learned or "").encode())
                state[4] += chars
            if done:
                yield rows(done)
        if state:
            yield rows([(current, state)])

    def rows(done):
        return pa.RecordBatch.from_arrays([
            pa.array([c for c, _ in done], pa.int64()), pa.array([s[0] for _, s in done], pa.int64()),
            pa.array([s[1].hexdigest() for _, s in done]), pa.array([s[2] for _, s in done], pa.int64()),
            pa.array([s[3].hexdigest() for _, s in done]), pa.array([s[4] for _, s in done], pa.int64())],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def chat_vocabulary() -> list[bytes]:
    return read_ranks(vocabulary_file(None, "byte_bpe_50k.tiktoken"))
