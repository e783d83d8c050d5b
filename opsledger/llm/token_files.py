"""Token ids in compressed binary files that can be read document by document.

A file is a series of independent zstandard frames, each holding the ids of some
whole documents as little-endian unsigned 32-bit integers. Two skippable frames
follow: the document index, and the seek table of the zstandard seekable format
with the size and checksum of every frame. A plain zstandard reader sees the ids
alone; a reader that wants few documents decompresses only their frames.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.staging import stage
from opsledger.llm.tokens import ROWS_AT_ONCE, shared_encoder

FRAME_BYTES = 1 << 20
_SKIPPABLE, _INDEX = 0x184D2A5E, 0x184D2A5D
_SEEK_END = 0x8F92EAB1
_FRAME = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("frame", "<u4"), ("tokens", "<u4")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Write documents one after the other to an open binary file."""

    def __init__(self, file):
        self._file, self._packer = file, zstandard.ZstdCompressor(level=3)
        self._waiting, self._size = [], 0
        self._frames: list[tuple] = []
        self._documents: list[tuple] = []

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        """Append one document's ids. A document never spans frames."""
        if self._waiting and self._size + len(tokens) > FRAME_BYTES:
            self._end_frame()
        self._documents.append((doc_id or 0, doc_id is not None, len(self._frames), len(tokens) // 4))
        self._waiting.append(tokens)
        self._size += len(tokens)

    def _end_frame(self) -> None:
        plain = b"".join(self._waiting)
        packed = self._packer.compress(plain)
        self._file.write(packed)
        self._frames.append((len(packed), len(plain), _checksum(plain)))
        self._waiting, self._size = [], 0

    def close(self) -> None:
        """Write the last frame, the document index and the seek table."""
        if self._waiting:
            self._end_frame()
        index = zstandard.compress(np.array(self._documents, _DOCUMENT).tobytes())
        index += struct.pack("<II", len(index), _checksum(index))
        self._file.write(struct.pack("<II", _INDEX, len(index)) + index)
        table = np.array(self._frames, _FRAME).tobytes() + struct.pack("<IBI", len(self._frames), 0x80, _SEEK_END)
        self._file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Read documents from an open binary file that can seek."""

    def __init__(self, file):
        self._file = file
        end = file.seek(0, 2)
        count, _, magic = struct.unpack("<IBI", self._read(end - 9, 9))
        if magic != _SEEK_END:
            raise ValueError("the file has no seek table")
        table = end - 9 - count * _FRAME.itemsize
        self._frames = np.frombuffer(self._read(table, count * _FRAME.itemsize), _FRAME)
        self._starts = np.concatenate(([0], np.cumsum(self._frames["packed"], dtype=np.int64)))
        size, checksum = struct.unpack("<II", self._read(table - 16, 8))
        index = self._read(table - 16 - size, size)
        if _checksum(index) != checksum:
            raise ValueError("the document index is damaged")
        self.documents = np.frombuffer(zstandard.decompress(index), _DOCUMENT)

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def frame(self, number: int) -> bytes:
        """The ids in one frame, checked."""
        packed = self._read(int(self._starts[number]), int(self._frames["packed"][number]))
        plain = zstandard.decompress(packed, max_output_size=int(self._frames["plain"][number]))
        if _checksum(plain) != self._frames["checksum"][number]:
            raise ValueError(f"frame {number} is damaged")
        return plain

    def read(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
        """Ids of the ``wanted`` documents, or of all, in file order; only their frames are read."""
        rows = self.documents
        hits = np.ones(len(rows), bool) if wanted is None else np.isin(rows["doc_id"], list(wanted)) & (rows["known"] == 1)
        ends = np.cumsum(rows["tokens"], dtype=np.int64) * 4
        loaded, plain, first = -1, b"", 0
        for place in np.flatnonzero(hits):
            row = rows[place]
            if row["frame"] != loaded:
                loaded, plain = int(row["frame"]), self.frame(row["frame"])
                head = int(np.searchsorted(rows["frame"], loaded))
                first = int(ends[head - 1]) if head else 0
            end = int(ends[place]) - first
            yield (int(row["doc_id"]) if row["known"] else None), plain[end - 4 * int(row["tokens"]) : end]


def _write(vocabulary: str, end_id: int, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(vocabulary), end_id.to_bytes(4, "little")
        shard, tokens = TaskContext.get().partitionId(), 0
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        # A name of its own for each attempt: only files in the returned list count.
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.zst"
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            writer = TokenFileWriter(file)
            for batch in batches:
                ids = batch["doc_id"].to_pylist()
                for first in range(0, len(ids), ROWS_AT_ONCE):
                    found = encoder.encode(batch["text"].slice(first, ROWS_AT_ONCE).to_pylist())
                    for doc_id, one in zip(ids[first : first + ROWS_AT_ONCE], found):
                        writer.add(doc_id, one + end)
                        tokens += len(one) // 4 + 1
            writer.close()
        yield pa.RecordBatch.from_pydict({"shard": [shard], "name": [name], "tokens": [tokens]})

    return run


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write all documents' ids in ascending ``doc_id`` order; returns ``shard, name, tokens`` per file.

    Each document ends with ``end_id``; a NULL or empty text is that id alone, and a
    NULL ``doc_id`` comes first. ``folder`` is a URI that all executors can write to.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(_write(vocabulary, end_id, f"{folder}/files"), "shard long, name string, tokens long")
    return stage(files, folder, "manifest")


def _read_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            ids, starts, tokens = zip(*rows)
            columns = [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "tokens"])

        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(f"{path}/{name}") as file:
                    rows, size = [], 0
                    for doc_id, tokens in TokenFileReader(file).read():
                        rows.append((doc_id, start, tokens))
                        start, size = start + len(tokens) // 4, size + len(tokens)
                        if size > 8 * FRAME_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    return run


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """All documents in the listed files: ``doc_id, start`` (ids of all documents before it) and ``tokens``."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so a single task can add up where each begins.
    begun = files.select("shard", "name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    count = max(1, files.count())
    return begun.repartition(count, "shard").mapInArrow(_read_files(f"{folder}/files"), "doc_id long, start long, tokens binary")
