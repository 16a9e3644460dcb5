"""Counts over a fixed range of hash slots, summed over a whole corpus.

Each task counts into one array and sends it in blocks; equal blocks meet in one
task, which adds them as they stream in.  A task thus holds only its own blocks,
however many partitions the corpus has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 4096
BLOCK_TYPE = "name string, block int, counts binary"
_SCHEMA = pa.schema([("name", pa.string()), ("block", pa.int32()), ("counts", pa.binary())])


def _as_batch(arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    rows = [(name, i // BLOCK, counts[i:i + BLOCK].astype("<i8").tobytes())
            for name, counts in arrays.items() for i in range(0, len(counts), BLOCK)
            if counts[i:i + BLOCK].any()]
    columns = list(zip(*rows)) or [[], [], []]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def sum_over_corpus(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]]) -> DataFrame:
    """Total counts per (name, block) of what ``count`` returns for each partition of ``df``.

    ``count`` gets the Arrow batches of a partition and returns named arrays of
    counts; the result has one row per name and block of BLOCK slots with a
    count that is not zero.
    """
    def partial(batches):
        yield _as_batch(count(batches))

    def total(batches):
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(counts, "<i8")
                if (name, block) in sums:
                    sums[name, block] += part
                else:
                    sums[name, block] = part.copy()
        rows = [(name, block, part.tobytes()) for (name, block), part in sums.items()]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)

    return (df.mapInArrow(partial, BLOCK_TYPE).repartition("name", "block")
            .mapInArrow(total, BLOCK_TYPE))


def to_arrays(totals: DataFrame, slots: int) -> dict[str, np.ndarray]:
    """The summed counts as one array of ``slots`` entries per name (on the driver: names x slots)."""
    out: dict[str, np.ndarray] = {}
    for row in totals.toLocalIterator():
        array = out.setdefault(row["name"], np.zeros(slots, np.int64))
        part = np.frombuffer(row["counts"], "<i8")
        array[row["block"] * BLOCK:row["block"] * BLOCK + len(part)] = part
    return out
