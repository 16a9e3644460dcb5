"""Fingerprints of ordered texts that belong together, however many there are."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame


def ordered_digests(rows: DataFrame, key: str, order: list[str], text: str, separator: str) -> DataFrame:
    """(key, digest): SHA-256 of each key's texts in order, joined by ``separator``.

    A key's rows stream through the hash one after the other, so none of its texts
    has to be held.  Rows without a key are left out; a null text counts as empty.
    """
    kind = rows.schema[key].dataType.simpleString()
    joint = separator.encode()

    def digest(batches):
        current, state = None, None
        for batch in batches:
            keys, digests = [], []
            for found, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if found == current:
                    state.update(joint)
                else:
                    if state:
                        keys.append(current)
                        digests.append(state.hexdigest())
                    current, state = found, hashlib.sha256()
                state.update((value or "").encode())
            yield pa.record_batch([pa.array(keys, batch.schema.field(0).type), pa.array(digests, pa.string())], [key, "digest"])
            last = batch.schema.field(0).type
        if state:
            yield pa.record_batch([pa.array([current], last), pa.array([state.hexdigest()])], [key, "digest"])

    ordered = rows.filter(rows[key].isNotNull()).repartition(key).sortWithinPartitions(key, *order)
    return ordered.select(key, text).mapInArrow(digest, f"{key} {kind}, digest string")
