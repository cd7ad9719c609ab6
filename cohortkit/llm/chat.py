"""Chat conversations as training text with a loss mask, assembled as columns of bytes.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line feed. Control strings of this and other common
templates inside roles and texts get a backslash after their first character (one more if they have some already), so
they can neither end a turn nor be read as control tokens, and come back unchanged.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text_blocks import text_column
from cohortkit.session import ship_package

START, MIDDLE, END = b"<|im_start|>", b"<|im_sep|>", b"<|im_end|>\n"
CONTROL = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>>)"
ESCAPED = re.compile(r"([<\[])\\(\\*)" + CONTROL)
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.S)
PART_ROWS = 2_000


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([<\[])(\\*)" + CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text) if "\\" in text else text


def gather(pieces: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Row by row, the bytes of each column in turn: one buffer, and where each piece begins (rows x columns + 1).

    A column is (bytes, offsets). Lengths give the places, and each column is copied into the buffer at once.
    """
    lengths = np.stack([np.diff(offsets) for _, offsets in pieces], axis=1)
    begins = np.r_[0, np.cumsum(lengths.ravel())]
    out = np.empty(int(begins[-1]), np.uint8)
    for k, (data, offsets) in enumerate(pieces):
        own = lengths[:, k]
        shift = np.repeat(begins[k:-1:len(pieces)] - offsets[:-1], own)
        source = np.arange(int(own.sum())) + np.repeat(offsets[:-1] - np.cumsum(own) + own, own)
        out[source + shift] = data[source]
    return out, begins


def format_turns(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The formatted bytes of turns laid end to end, and the places of their five pieces."""
    fixed = lambda b: (np.frombuffer(b * len(texts), np.uint8), np.arange(len(texts) + 1) * len(b))
    return gather([fixed(START), text_column(escape(roles)), fixed(MIDDLE), text_column(escape(texts)), fixed(END)])


def format_chats(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Formatted text of all conversations of ``turns`` (conv_id, turn, role, text).

    Rows: conv_id, part (from 0), text and loss, a list of begin and end positions (characters) of the texts of role
    ``learn`` in it. A conversation has one part unless it is very long; parts hold whole turns and follow each other.
    Turns are ordered by turn (null first), then role and text; repeated rows are turns of their own, null roles and
    texts count as empty, and rows without conv_id form one conversation. An empty table gives no rows.
    """
    ship_package(turns.sparkSession)
    ordered = turns.select(F.col("conv_id").cast("long"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")

    def run(batches):
        last, part = object(), 0
        for whole in batches:
            for low in range(0, whole.num_rows, PART_ROWS):
                batch = whole.slice(low, PART_ROWS)
                keys = batch.column(0).to_pylist()
                data, begins = format_turns(batch.column(2), batch.column(3))
                chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][begins]
                learned = pc.equal(batch.column(2), learn).to_numpy(zero_copy_only=False)
                edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
                parts, losses = [], []
                for a, b in zip(edges, edges[1:]):
                    part = part + 1 if keys[a] == last else 0
                    last = keys[a]
                    parts.append(part)
                    rows = np.flatnonzero(learned[a:b]) + a
                    losses.append((np.stack([chars[5 * rows + 3], chars[5 * rows + 4]], axis=1) - chars[5 * a]).ravel())
                places = begins[5 * np.array(edges)].astype(np.int64)
                texts = pa.LargeStringArray.from_buffers(len(parts), pa.py_buffer(places), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[a] for a in edges[:-1]], pa.int64()), pa.array(parts, pa.int32()),
                     texts.cast(pa.string()), pa.array(losses, pa.list_(pa.int64()))], names=["conv_id", "part", "text", "loss"])

    return ordered.mapInArrow(run, "conv_id long, part int, text string, loss array<long>")


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(text)]


def summarize(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted parts hold: turns, loss text and their digests, read back from the text."""
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")

    def run(batches):
        now, state = object(), None
        done: list[tuple] = []
        close = lambda: done.append((now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
        for batch in batches:
            for key, text, loss in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if state is None or key != now:
                    if state is not None:
                        close()
                    now, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for a, b in zip(loss[::2], loss[1::2]):
                    learned = unescape(text[a:b])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            if done:
                yield summary_batch(done)
                done.clear()
        if state is not None:
            close()
            yield summary_batch(done)

    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                   "formatted_chars long")


def summary_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=NAMES)


NAMES = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
