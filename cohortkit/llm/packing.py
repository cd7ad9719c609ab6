"""Packing documents into fixed-length training sequences by swap-based local search.

Documents are spread over groups by a hash of their keys; every group is packed on its own, so no task sees more
than ``GROUP_ITEMS`` pieces on average, and each group wastes less than a sequence more than packing all at once.
Within a group a first best-fit placement is improved by moves and exchanges (one for one, two for one) that carry
tokens from the emptiest sequence into fuller ones. Each step raises the sum of squared fills, so the search ends; it
stops early once the number of sequences equals the least possible for the group's tokens.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cohortkit.llm.text_blocks import arrow_map
from cohortkit.llm.word_tokens import loaded, slices, tokenizer_file
from cohortkit.session import ship_package

GROUP_ITEMS = 20_000


def token_pieces(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer_dir: str | None = None,
                 tokenizer: str = "word_bpe_49k.json", with_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` tokens if there are more.

    Rows: doc_id, piece (from 0), start (the document's tokens before it), length, ids_crc32 (of the ids as
    little-endian 32-bit integers) and, if asked for, ids in that form. A null or empty text gives ``end_id`` alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(open(tokenizer_file(tokenizer_dir, tokenizer)).read())
    final, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batch):
        model = loaded(shared.value)
        keys = batch.column(0).to_pylist()
        for row, texts in slices(batch.column(1)):
            out = []
            for key, ids in zip(keys[row:row + len(texts)], model.encode(texts)):
                ids += final
                for k in range(0, len(ids), step):
                    part = ids[k:k + step]
                    out.append((key, k // step, k // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*out))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays[:5 + with_ids], names=NAMES[:5 + with_ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return arrow_map(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), cut, schema)


NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]


def pack(items: DataFrame, keys: list[str], length: str = "length", capacity: int = 4096,
         expected: int | None = None) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: its sequence of at most ``capacity`` tokens and its place there.

    Places are gapless from 0. Lengths must lie in 1..capacity. An empty table gives an empty result; repeated rows
    are separate items. Columns named sequence_id, offset or _group are replaced. ``expected`` is about the number of
    items, which sets the number of groups; without it they are counted first, which computes ``items`` once more.
    """
    ship_package(items.sparkSession)
    items = items.drop("sequence_id", "offset", "_group")
    groups = max(1, -(-(items.count() if expected is None else expected) // GROUP_ITEMS))
    schema = StructType(list(items.schema.fields)).add("sequence_id", LongType()).add("offset", LongType())

    def place(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table.column(length).to_numpy()
        bins = pack_group(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.r_[True, np.diff(bins[order]) > 0]
        base = (ends - lengths[order])[first][np.cumsum(first) - 1]
        offsets = np.empty(len(order), np.int64)
        offsets[order] = ends - lengths[order] - base
        return (table.drop_columns("_group").append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offsets)))

    return (items.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
            .groupBy("_group").applyInArrow(place, schema))


def pack_group(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin (0..n-1, none empty) of each item of one group."""
    bins, space = best_fit(lengths, capacity)
    least = -(-int(lengths.sum()) // capacity)
    alive = len(space)
    while alive > least and empty_one(lengths, bins, space, capacity):
        alive -= 1
    return np.unique(bins, return_inverse=True)[1].astype(np.int64)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest first, each into the fullest bin with room. ``open_spaces`` has bit s set if a bin has s tokens left."""
    bins = np.empty(len(lengths), np.int64)
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_spaces, count = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = open_spaces >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            b = with_space[left].pop()
            if not with_space[left]:
                open_spaces ^= 1 << left
        else:
            left, b, count = capacity, count, count + 1
        bins[i] = b
        with_space[left - need].append(b)
        open_spaces |= 1 << (left - need)
    return bins, capacity - np.bincount(bins, lengths, count).astype(np.int64)


def empty_one(lengths: np.ndarray, bins: np.ndarray, space: np.ndarray, capacity: int) -> bool:
    """Carry the emptiest bin's tokens into fuller underfull bins until it is empty (its space becomes -1) or stuck."""
    used = np.where(space >= 0, space, -1)
    source = int(np.argmax(used))
    while True:
        own = np.flatnonzero(bins == source)
        if not len(own):
            space[source] = -1
            return True
        if not (_move(lengths, bins, space, source, own) or _exchange(lengths, bins, space, source, own)
                or _exchange_two(lengths, bins, space, source, own) or _gather_space(lengths, bins, space, source)):
            return False


def _shift(lengths, bins, space, source: int, target: int, out: list[int], back: list[int]) -> bool:
    gain = int(lengths[out].sum() - lengths[back].sum())
    bins[out], bins[back] = target, source
    space[target] -= gain
    space[source] += gain
    return True


def _move(lengths, bins, space, source, own) -> bool:
    """A document into the fullest bin with room for it."""
    for i in own[np.argsort(-lengths[own])].tolist():
        room = np.where(space >= lengths[i], space, np.iinfo(np.int64).max)
        room[source] = np.iinfo(np.int64).max
        target = int(np.argmin(room))
        if room[target] < np.iinfo(np.int64).max:
            return _shift(lengths, bins, space, source, target, [i], [])
    return False


def _exchange(lengths, bins, space, source, own, spared: int = -1) -> bool:
    """One document for a shorter one elsewhere (not in ``spared``), carrying over as many tokens as possible."""
    best, pick = 0, None
    others = np.flatnonzero((bins != source) & (bins != spared) & (space[bins] > 0))
    for i in own.tolist():
        gain = lengths[i] - lengths[others]
        room = space[bins[others]]
        gain = np.where((gain <= room) & (room - gain < space[source]), gain, 0)
        if len(gain) and gain.max() > best:
            j = int(np.argmax(gain))
            best, pick = int(gain[j]), (i, int(others[j]))
    return pick is not None and _shift(lengths, bins, space, source, int(bins[pick[1]]), [pick[0]], [pick[1]])


def _gather_space(lengths, bins, space, source) -> bool:
    """An exchange between two other underfull bins that leaves the fuller one fuller than either was."""
    for other in np.argsort(-space, kind="stable").tolist():
        if space[other] <= 0:
            return False
        if other != source and _exchange(lengths, bins, space, other, np.flatnonzero(bins == other), source):
            return True
    return False


def _exchange_two(lengths, bins, space, source, own) -> bool:
    """Two documents for one elsewhere, or one for two neighbours (by length) of the same bin."""
    others = np.flatnonzero((bins != source) & (space[bins] > 0))
    if not len(others):
        return False
    order = others[np.lexsort((lengths[others], bins[others]))]
    same = bins[order[1:]] == bins[order[:-1]]
    left, right = order[:-1][same], order[1:][same]
    for i in own.tolist():
        gain = lengths[i] - lengths[left] - lengths[right]
        fits = np.flatnonzero((gain > 0) & (gain <= space[bins[left]]))
        if len(fits):
            j = fits[np.argmax(gain[fits])]
            return _shift(lengths, bins, space, source, int(bins[left[j]]), [i], [int(left[j]), int(right[j])])
    for a in range(len(own)):
        for b in range(a + 1, len(own)):
            gain = lengths[own[a]] + lengths[own[b]] - lengths[others]
            fits = np.flatnonzero((gain > 0) & (gain <= space[bins[others]]))
            if len(fits):
                j = fits[np.argmax(gain[fits])]
                return _shift(lengths, bins, space, source, int(bins[others[j]]), [int(own[a]), int(own[b])],
                              [int(others[j])])
    return False
