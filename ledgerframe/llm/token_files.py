"""Token identifiers in compressed files from which single documents can be read.

Every document is one or more Zstandard frames of its own, each with a
checksum.  Behind them stand two frames that decompressors skip: an index of
the documents and, at the very end, the seek table of the seekable Zstandard
format, so any Zstandard tool reads the files as well.  A reader fetches the
end of a file first and then only the frames of the documents it wants.

Files are sorted by document.  A task that is lost leaves at most a file that
the list of files, written by Spark when all tasks are done, does not name.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.frames import partitions
from ledgerframe.llm.tokens import TokenEncoder, tokenizer_definition

# Magic numbers of the seekable format: its skippable frame and its footer; and one of those free for other use.
_SEEK_TABLE, _FOOTER, _INDEX = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
_FRAME_BYTES, _READ_BYTES = 4 << 20, 8 << 20


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def write_documents(stream: pa.NativeFile, documents: Iterable[tuple[Any, bytes]], key_type: pa.DataType) -> pa.Table:
    """Write keys with their identifiers as one file; returns its index: ``key``, ``frames`` and ``length`` in identifiers."""
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    keys, counts, lengths, frames = [], [], [], []
    for key, ids in documents:
        parts = [ids[start:start + _FRAME_BYTES] for start in range(0, len(ids), _FRAME_BYTES)]
        for part in parts:
            frame = compress(part)
            stream.write(frame)
            frames.append((len(frame), len(part)))
        keys.append(key), counts.append(len(parts)), lengths.append(len(ids) // 4)
    index = pa.table({"key": pa.array(keys, key_type), "frames": pa.array(counts, pa.int32()), "length": pa.array(lengths, pa.int64())})
    content = pa.BufferOutputStream()
    with pa.ipc.new_stream(content, index.schema) as writer:
        writer.write_table(index)
    skipped = _skippable(_INDEX, content.getvalue().to_pybytes())
    frames.append((len(skipped), 0))
    stream.write(skipped)
    stream.write(_skippable(_SEEK_TABLE, np.array(frames, "<u4").tobytes() + struct.pack("<IBI", len(frames), 0, _FOOTER)))
    return index


class TokenFile:
    """A file of documents opened for reading: ``keys``, ``lengths``, and the identifiers of chosen documents."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        size = source.size()
        count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != _FOOTER:
            raise ValueError("not a file of token identifiers: the seek table is missing")
        sizes = np.frombuffer(source.read_at(8 * count, size - 9 - 8 * count), "<u4")[::2]
        self._starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        index = pa.ipc.open_stream(source.read_at(int(sizes[-1]) - 8, int(self._starts[-2]) + 8)).read_all()
        self.keys, self.lengths = index["key"].combine_chunks(), index["length"].to_numpy()
        self._frames = np.concatenate([[0], np.cumsum(index["frames"].to_numpy(), dtype=np.int64)])

    def documents(self, places: np.ndarray) -> Iterator[bytes]:
        """The identifiers of the documents at these ascending places; a damaged frame raises an error."""
        decompress = zstandard.ZstdDecompressor().decompress
        begins = self._starts[self._frames[places]]
        # Neighbours are fetched together, some megabytes at a time.
        cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(begins // _READ_BYTES) != 0)) + 1
        for run in np.split(places, cuts) if len(places) else []:
            offset = int(self._starts[self._frames[run[0]]])
            data = self._source.read_at(int(self._starts[self._frames[run[-1] + 1]]) - offset, offset)
            for place in run:
                edges = self._starts[self._frames[place]:self._frames[place + 1] + 1] - offset
                yield b"".join(decompress(data[start:end]) for start, end in zip(edges, edges[1:]))


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it; Hadoop writes local folders as ``file:/path``."""
    system, path = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))
    return system, path.rstrip("/")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 0, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode all texts, each closed by ``end_id``, and write them in ascending order of the key.

    One file for each shuffle partition goes to ``folder``, which must be new
    and reachable from all executors.  Null and empty texts have the closing
    identifier alone, documents without a key come first, and those with equal
    keys, repeated rows too, are ordered by text.  Other columns are not written.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))
    ending = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(vocabulary.value)
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return

        def encoded() -> Iterator[tuple[Any, bytes]]:
            for batch in chain([first], batches):
                yield from zip(batch.column(0).to_pylist(), (ids + ending for ids in encoder.encode_all(batch.column(1).to_pylist())))

        system, path = _open(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.zst"
        system.create_dir(f"{path}/data")
        with system.open_output_stream(f"{path}/data/{name}", compression=None) as stream:
            index = write_documents(stream, encoded(), first.schema.field(0).type)
        ends = pc.min_max(index["key"])
        yield pa.RecordBatch.from_pylist([{
            "part": part, "name": name, "n_ids": pc.sum(index["length"]).as_py(), "first": ends["min"].as_py(), "last": ends["max"].as_py()}])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange(partitions(docs), "key")
    files = rows.sortWithinPartitions("key", "text").mapInArrow(write, f"part long, name string, n_ids long, first {kind}, last {kind}")
    files.write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, keys: Sequence | None = None, key: str = "doc_id") -> DataFrame:
    """Documents as written: the key, ``start`` (identifiers of all documents before it) and ``token_ids``.

    With ``keys``, only files that may hold them are opened and only the frames
    of these documents are read and decompressed.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    if keys is not None:
        files = files.where(F.exists(F.array(*map(F.lit, keys)), lambda wanted: wanted.between(F.col("first"), F.col("last"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        for name, start in ((row["name"], row["start"]) for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{path}/data/{name}") as source:
                file = TokenFile(source)
                starts = start + np.cumsum(file.lengths) - file.lengths
                places = np.arange(len(file.keys))
                if keys is not None:
                    places = places[pc.is_in(file.keys, pa.array(keys, file.keys.type)).to_numpy(zero_copy_only=False)]
                found, size, first = [], 0, 0
                for at, ids in enumerate(file.documents(places), 1):
                    found.append(ids)
                    size += len(ids)
                    if size > _READ_BYTES or at == len(places):
                        chosen = places[first:at]
                        yield pa.RecordBatch.from_arrays(
                            [file.keys.take(pa.array(chosen)), pa.array(starts[chosen]), pa.array(found, pa.binary())], ["key", "start", "token_ids"])
                        found, size, first = [], 0, at

    kind = files.schema["first"].dataType.simpleString()
    return files.select("name", "start").repartition(partitions(files)).mapInArrow(
        read, f"key {kind}, start long, token_ids binary").withColumnRenamed("key", key)
