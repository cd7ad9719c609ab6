"""One network that predicts a number and a yes/no answer from several blocks of features.

Each block has its own hidden layer; their outputs are joined, pass a shared layer and end in two outputs. Every epoch is one
pass over the rows that sums the gradients of both losses; a row without a known answer counts for the other loss only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.iterate import sum_batches, sum_partials
from cohortkit.plans.common import materialize
from cohortkit.session import ship_package

TRAIN, VALID, TEST = 0.0, 1.0, 2.0


def pack_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(flags, numbers, others): each row of numeric ``columns``, with a bit for each 1 and other values than 0 and 1 as doubles.

    ``others`` lists the columns that ``numbers`` holds: those with such a value in some row of the same batch.
    """

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in columns])
                others = np.flatnonzero(((x != 0) & (x != 1)).any(axis=0)).astype(np.int16)
                yield pa.RecordBatch.from_arrays(
                    [_cells(np.packbits(x == 1, axis=1)), _cells(np.ascontiguousarray(x[:, others])), _cells(np.tile(others, (len(x), 1)))],
                    names=["flags", "numbers", "others"])

    ship_package(rows.sparkSession)
    return rows.select(*columns).mapInArrow(pack, "flags binary, numbers binary, others binary")


def _cells(values: np.ndarray) -> pa.Array:
    """A binary cell with the bytes of each row of ``values``."""
    width = values.shape[1] * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(np.arange(len(values) + 1, dtype=np.int32) * np.int32(width)),
                                                            pa.py_buffer(values.tobytes())])


def unpack_rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The (rows x ``width``) matrix of rows as ``pack_rows`` returns them."""
    flags = np.frombuffer(b"".join(batch.column("flags").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    x = np.unpackbits(flags, axis=1, count=width).astype(np.float64)
    kinds = batch.column("others").dictionary_encode()
    for i, others in enumerate(kinds.dictionary.to_pylist()):
        own = np.flatnonzero(kinds.indices.to_numpy() == i)
        places = np.frombuffer(others, np.int16)
        x[np.ix_(own, places)] = np.frombuffer(b"".join(batch.column("numbers").take(pa.array(own)).to_pylist())).reshape(len(own), len(places))
    return x


@dataclass
class JointNetwork:
    """``blocks`` names the feature columns of each block. Rows also have columns role, number and answer (null: unknown)."""

    blocks: list[list[str]]
    hidden: int = 8
    shared: int = 16
    seed: int = 42
    weights: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        sizes = [(len(b), self.hidden) for b in self.blocks] + [(self.hidden * len(self.blocks), self.shared), (self.shared, 2)]
        self.weights = [w for a, b in sizes for w in (rng.normal(scale=np.sqrt(1.0 / max(a, 1)), size=(a, b)), np.zeros(b))]

    @property
    def columns(self) -> list[str]:
        return ["role", "number", "answer", *[c for b in self.blocks for c in b]]

    def _layers(self, x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        cuts = np.cumsum([len(b) for b in self.blocks])[:-1]
        parts = np.split(x, cuts, axis=1)
        joined = np.hstack([np.maximum(p @ self.weights[2 * i] + self.weights[2 * i + 1], 0.0) for i, p in enumerate(parts)])
        shared = np.maximum(joined @ self.weights[-4] + self.weights[-3], 0.0)
        return parts, joined, shared, shared @ self.weights[-2] + self.weights[-1]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the chance of a yes for each row of features."""
        out = self._layers(x)[-1]
        return out[:, 0], 1 / (1 + np.exp(-np.clip(out[:, 1], -30, 30)))

    def losses(self, rows: np.ndarray) -> np.ndarray:
        """[squared error, rows, log loss, rows with an answer] of rows in the order of ``columns``."""
        number, chance = self.predict(rows[:, 3:])
        known = ~np.isnan(rows[:, 2])
        right = np.where(rows[known, 2] == 1, chance[known], 1 - chance[known])
        return np.array([((number - rows[:, 1]) ** 2).sum(), len(rows), -np.log(right).sum(), known.sum()])

    def gradient(self, rows: np.ndarray) -> np.ndarray:
        """Summed gradient of half the squared error and of the log loss, flat, in the order of ``weights``."""
        parts, joined, shared, out = self._layers(rows[:, 3:])
        chance = 1 / (1 + np.exp(-np.clip(out[:, 1], -30, 30)))
        slope = np.column_stack([out[:, 0] - rows[:, 1], np.where(np.isnan(rows[:, 2]), 0.0, chance - rows[:, 2])])
        back = (slope @ self.weights[-2].T) * (shared > 0)
        first = (back @ self.weights[-4].T) * (joined > 0)
        found = []
        for i, part in enumerate(parts):
            own = first[:, i * self.hidden:(i + 1) * self.hidden]
            found += [part.T @ own, own.sum(axis=0)]
        found += [joined.T @ back, back.sum(axis=0), shared.T @ slope, slope.sum(axis=0)]
        return np.concatenate([g.ravel() for g in found])

    def fit(self, rows: DataFrame, epochs: int = 80, rate: float = 0.02, decay: float = 1e-3, patience: int = 8) -> JointNetwork:
        """Adam on the rows of role TRAIN; keeps the weights with the least summed mean losses on those of role VALID."""
        size = sum(w.size for w in self.weights)

        def stats(batch: np.ndarray) -> np.ndarray:
            return np.concatenate([self.gradient(batch[batch[:, 0] == TRAIN]), [(batch[:, 0] == TRAIN).sum()],
                                   self.losses(batch[batch[:, 0] == VALID])])

        # Every epoch reads all rows, so they are kept small.
        packed = materialize(pack_rows(rows.where(F.col("role") != TEST), self.columns))
        mean, spread = np.zeros(size), np.zeros(size)
        best, least, waited = self.weights, np.inf, 0
        for epoch in range(1, epochs + 1):
            total = sum_batches(packed, lambda batch: stats(unpack_rows(batch, len(self.columns)))[None], (1, size + 5))[0]
            squared, n, log_loss, answered = total[size + 1:]
            loss = squared / max(n, 1) + log_loss / max(answered, 1)
            if loss < least:
                best, least, waited = self.weights, loss, 0
            else:
                waited += 1
                if waited == patience:
                    break
            flat = np.concatenate([w.ravel() for w in self.weights])
            slope = total[:size] / max(total[size], 1) + decay * flat
            mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
            flat = flat - rate * (mean / (1 - 0.9 ** epoch)) / (np.sqrt(spread / (1 - 0.999 ** epoch)) + 1e-8)
            cuts = np.cumsum([w.size for w in self.weights])[:-1]
            self.weights = [part.reshape(w.shape) for part, w in zip(np.split(flat, cuts), self.weights)]
        self.weights = best
        return self

    def held_out(self, rows: DataFrame) -> np.ndarray:
        """[sum of absolute errors, rows, right answers, rows with an answer] over rows of role TEST."""

        def stats(batch: np.ndarray) -> np.ndarray:
            test = batch[batch[:, 0] == TEST]
            number, chance = self.predict(test[:, 3:])
            known = ~np.isnan(test[:, 2])
            return np.array([np.abs(number - test[:, 1]).sum(), len(test), ((chance > 0.5) == (test[:, 2] == 1))[known].sum(), known.sum()])

        return sum_partials(rows, self.columns, stats, 4)
