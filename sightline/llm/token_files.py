"""Token ids in Arrow stream files of equal-length sequences.

A file holds the ids of consecutive documents as fixed-size lists, with a mask
that tells ids from the padding after the last one.  Ids have the smallest
unsigned type that holds the vocabulary.  Buffers are not compressed, so a reader
that maps the file gets any sequence without copying it.  A second stream file
beside it lists where each document starts.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.text_pieces import ENCODED_BYTES, library_encoder
from sightline.llm.word_hashes import text_slices

SEQUENCE = 2048
SEQUENCES_PER_BATCH = 256
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _sequence_batch(ids: np.ndarray, length: int) -> pa.RecordBatch:
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[:len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    bits = pa.Array.from_buffers(pa.bool_(), len(mask), [None, pa.py_buffer(np.packbits(mask, bitorder="little"))])
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
                            pa.FixedSizeListArray.from_arrays(bits, length)], ["ids", "mask"])


class SequenceWriter:
    """Writes documents' ids, in order, to one token file and its index."""

    def __init__(self, path: str, kind: np.dtype, length: int = SEQUENCE):
        self.store, self.path = fs.FileSystem.from_uri(path)
        self.length, self.kind = length, kind
        self.block = length * SEQUENCES_PER_BATCH
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0
        schema = _sequence_batch(np.zeros(1, kind), length).schema
        self.sinks = [self.store.open_output_stream(self.path + end) for end in (".arrows", ".index.arrows")]
        self.ids, self.index = (pa.ipc.new_stream(s, k) for s, k in zip(self.sinks, (schema, _INDEX)))

    def write(self, doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        """Append documents given by their ids end to end and n + 1 offsets."""
        starts = ends[:-1] + self.written + self.held
        self.index.write_batch(pa.record_batch([doc_ids.cast(pa.int64()), pa.array(starts), pa.array(np.diff(ends))], schema=_INDEX))
        self.waiting.append(ids.astype(self.kind))
        self.held += len(ids)
        if self.held >= self.block:
            self._flush(self.held - self.held % self.block)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, self.kind)
        for at in range(0, n, self.block):
            self.ids.write_batch(_sequence_batch(ids[at:min(at + self.block, n)], self.length))
        self.waiting, self.held, self.written = [ids[n:]], len(ids) - n, self.written + n

    def close(self) -> int:
        """Write the last, padded sequence; returns the number of ids in the file."""
        self._flush(self.held)
        for stream in (self.ids, self.index, *self.sinks):
            stream.close()
        return self.written


class SequenceFile:
    """Random access to the sequences and documents of one token file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        source = pa.memory_map(name + ".arrows") if local else store.open_input_file(name + ".arrows")
        self.batches = list(pa.ipc.open_stream(source))
        self.index = pa.ipc.open_stream(store.open_input_stream(name + ".index.arrows")).read_all()
        self.length = self.batches[0].schema.field("ids").type.list_size if self.batches else SEQUENCE
        self.block = self.length * SEQUENCES_PER_BATCH

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, mask) of sequence i; the ids are a view of the file."""
        batch, row = divmod(i, SEQUENCES_PER_BATCH)
        ids, mask = (c[row].values for c in self.batches[batch].columns)
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, n: int) -> np.ndarray:
        """Ids from position ``start`` on, across sequences."""
        parts = []
        while n > 0:
            batch, at = divmod(start, self.block)
            part = self.batches[batch].column(0).flatten().to_numpy()[at:at + n]
            parts.append(part)
            start, n = start + len(part), n - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint16), *parts])

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, position of its first id, ids) of every document."""
        for doc_id, start, n in zip(*(c.to_pylist() for c in self.index.columns)):
            yield doc_id, start, self.tokens(start, n)


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int,
                      id_col: str = "doc_id", text: str = "text", length: int = SEQUENCE) -> DataFrame:
    """Encode all documents in ascending id order into token files under ``folder``.

    Returns one row per file: (path, start, n_tokens), where start counts the ids
    of all files before it.  ``definition`` is the JSON text of a byte-level BPE
    tokenizer; ``end_id`` follows each document.  A null text is encoded as
    empty.  Rows with a null id come first; rows that repeat an id stand next to
    each other.  No documents give no files.  A task that runs again writes files
    of its own names, and only files of finished tasks are listed.
    """
    spark = docs.sparkSession
    spec = json.loads(definition)
    largest = max(end_id, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]))
    kind = np.dtype(np.uint16 if largest < 1 << 16 else np.uint32)
    shared = spark.sparkContext.broadcast(definition)

    def write(batches):
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encoder = library_encoder(shared.value)
        path = f"{folder}/{uuid.uuid4().hex}"
        writer = SequenceWriter(path, kind, length)
        least = first.column(0)[0].as_py()
        for batch in text_slices(chain([first], batches), "text", ENCODED_BYTES):
            ids, ends = encoder.encode(batch.column(1).to_pylist())
            writer.write(batch.column(0), np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends)))
        yield pa.record_batch([[path], pa.array([least], pa.int64()), [writer.close()]], ["path", "least", "n_tokens"])

    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    files = ordered.mapInArrow(write, "path string, least long, n_tokens long").collect()
    rows, start = [], 0
    for f in sorted(files, key=lambda f: (f["least"] is not None, f["least"])):
        rows.append((f["path"], start, f["n_tokens"]))
        start += f["n_tokens"]
    return spark.createDataFrame(rows, "path string, start long, n_tokens long")


def read_documents(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the listed token files.

    start counts the ids of all documents before it; ids_crc32 is the checksum of
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = SequenceFile(path)
                sums = [zlib.crc32(ids.astype("<u4")) for _, _, ids in found.documents()]
                starts = pa.array(found.index.column("start").to_numpy() + before)
                table = pa.table([found.index.column("doc_id"), starts, found.index.column("n_tokens"), pa.array(sums, pa.int64())],
                                 ["doc_id", "start", "n_tokens", "ids_crc32"])
                yield from table.combine_chunks().to_batches()

    n = max(1, files.count())
    return (files.select("path", "start").repartition(n, "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
