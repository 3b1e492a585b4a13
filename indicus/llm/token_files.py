"""Write the token ids of a corpus as packed binary files, and read any part of them back.

An id takes as many bits as the vocabulary's largest one needs. A file holds blocks of packed ids, then
the blocks' byte offsets, and the id and last token of each document. So a reader finds the blocks of a
range of tokens at once, and unpacks each of them with a few numpy operations.

Files follow each other in the order of document ids. A table beside them names them with the number of
tokens before each; a file that it doesn't name was left by a task that failed, and isn't part of the set.
"""

import json
import os
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

#: Ids in a block, and about how many documents go into a file.
BLOCK_IDS, FILE_DOCS = 1 << 16, 20_000
KNOWN_PIECES = 2_000_000

#: End of a file: mark, bits of an id, ids in a full block, and the numbers of ids, blocks and documents.
END_OF_FILE = struct.Struct("<8sQQQQQ")
MARK = b"PACKIDS1"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest first."""
    if bits % 8 == 0:
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes()
    planes = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(planes, bitorder="little").tobytes()


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    planes, whole = np.frombuffer(data, np.uint8), bits % 8 == 0
    if not whole:
        planes = np.unpackbits(planes, count=n * bits, bitorder="little")
    padded = np.zeros((n, 4 if whole else 32), np.uint8)
    padded[:, : len(planes) // max(n, 1)] = planes.reshape(n, -1)
    return (padded if whole else np.packbits(padded, axis=1, bitorder="little")).view("<u4").ravel()


class _Pieces(dict):
    """The ids of pieces of text by a byte-level tokenizer, each tokenized when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        if piece.isascii() and piece.lstrip(" ").isalpha():  # a word, with Ġ for the space before it
            ids = [t.id for t in self.model.tokenize(piece.replace(" ", "Ġ"))]
        else:
            ids = [t.id for part, _ in self.split(piece) for t in self.model.tokenize(part)]
        self[piece] = data = struct.pack(f"<{len(ids)}I", *ids)
        return data


class Encoder:
    """Token ids of texts by a tokenizer of the ``tokenizers`` library, given as JSON.

    A byte-level tokenizer never joins a word with what precedes or follows it, except for one space before
    it. So its texts are cut into words and the rest, and each distinct piece is tokenized once. Other
    tokenizers get whole texts. The names of special tokens are ordinary text inside a text.
    """

    #: Words, marks at their ends, line breaks before a word, and anything else up to a single space.
    PIECE = re.compile(r"(?s) ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?!\w)|[.,;:!?]+(?=[ \n])|\n(?=[A-Za-z])|.+?(?= \S)|.+")

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        about = json.loads(description)
        before = about.get("pre_tokenizer") or {}
        self.by_piece = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                         and not about.get("normalizer") and all(t["special"] for t in about.get("added_tokens", [])))
        self.pieces = _Pieces(self.tokenizer) if self.by_piece else None

    @property
    def largest_id(self) -> int:
        return max(self.tokenizer.get_vocab(True).values())

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.by_piece:
            return b"".join(map(self.pieces.__getitem__, self.PIECE.findall(text)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class _Writer:
    """One file of packed ids, written block by block."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int):
        self.stream, self.bits, self.block_ids = stream, bits, block_ids
        self.offsets, self.docs, self.ends = [0], [], []
        self.waiting, self.n_waiting, self.n_ids = [], 0, 0

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        self.docs.append(doc)
        self.ends.append(self.n_ids)
        if self.n_waiting >= self.block_ids:
            self._flush(self.n_waiting // self.block_ids * self.block_ids)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, "<u4")
        for at in range(0, n, self.block_ids):
            data = pack(ids[at : min(at + self.block_ids, n)], self.bits)
            self.stream.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._flush(self.n_waiting)
        self.stream.write(np.array(self.offsets, "<u8").tobytes())
        self.stream.write(np.array(self.ends, "<u8").tobytes())
        self.stream.write(np.array([d or 0 for d in self.docs], "<i8").tobytes())
        self.stream.write(np.array([d is None for d in self.docs], np.uint8).tobytes())
        self.stream.write(END_OF_FILE.pack(MARK, self.bits, self.block_ids, self.n_ids, len(self.offsets) - 1, len(self.docs)))
        self.stream.close()


class TokenFile:
    """Random access to the ids in one file, at a path or URI that pyarrow can open."""

    def __init__(self, path: str):
        system, at = fs.FileSystem.from_uri(path)
        self.stream = system.open_input_file(at)
        size = self.stream.size()
        end = self._bytes(size - END_OF_FILE.size, END_OF_FILE.size)
        mark, self.bits, self.block_ids, self.n_ids, blocks, docs = END_OF_FILE.unpack(end)
        if mark != MARK:
            raise ValueError(f"{path} is no file of packed token ids")
        about = 8 * (blocks + 1) + 17 * docs
        data = self._bytes(size - END_OF_FILE.size - about, about)
        self.offsets, self.ends = np.split(np.frombuffer(data, "<u8", blocks + 1 + docs).astype(np.int64), [blocks + 1])
        ids, null = np.frombuffer(data, "<i8", docs, 8 * (blocks + 1 + docs)), data[about - docs :]
        self.doc_ids = [None if n else i for i, n in zip(ids.tolist(), null)]

    def _bytes(self, start: int, n: int) -> bytes:
        self.stream.seek(start)
        return self.stream.read(n)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at places ``start`` to ``stop`` of the file. Only their blocks are read."""
        start, stop = max(start, 0), min(stop, self.n_ids)
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        data, parts = self._bytes(self.offsets[first], self.offsets[last + 1] - self.offsets[first]), []
        for b in range(first, last + 1):
            n = min(self.block_ids, self.n_ids - b * self.block_ids)
            parts.append(unpack(data[self.offsets[b] - self.offsets[first] : self.offsets[b + 1] - self.offsets[first]], n, self.bits))
        return np.concatenate(parts)[start - first * self.block_ids : stop - first * self.block_ids]

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's document number ``i``, with its end id."""
        return self.ids(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                      file_docs: int = FILE_DOCS, block_ids: int = BLOCK_IDS) -> None:
    """Tokenize every text of ``docs`` and write the ids into ``folder``, which must be new and shared.

    ``tokenizer`` is the path of a tokenizer's JSON file, which only the calling process reads. Each
    document ends with ``end_id``; a null or empty text is only that. Documents are in the order of
    their ids, which are whole numbers: null ones first, and equal ones by text. Repeated rows are written as often as they occur. Other columns
    aren't read. An empty table gives no file. The tokens of one document must fit in a task.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = file.read()
    bits, end = max(Encoder(description).largest_id, end_id).bit_length(), struct.pack("<I", end_id)
    folder = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder, out, name = None, None, f"{folder}/ids/{uuid.uuid4().hex}.ids"
        for batch in batches:
            if batch.num_rows and out is None:
                system, at = fs.FileSystem.from_uri(name)
                system.create_dir(at.rpartition("/")[0])
                encoder, out = Encoder(description), _Writer(system.open_output_stream(at), bits, block_ids)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                out.add(doc, np.frombuffer(encoder.encode(text or "") + end, "<u4"))
        if out is not None:
            out.close()
            row = [TaskContext.get().partitionId()], [name], [len(out.docs)], [out.n_ids]
            yield pa.record_batch([pa.array(row[0], pa.int32()), pa.array(row[1]), *map(pa.array, row[2:])],
                                  names=["number", "path", "n_docs", "n_ids"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    in_order = rows.repartitionByRange(docs.count() // file_docs + 1, "id", "text").sortWithinPartitions("id", "text")
    in_order.mapInArrow(write, "number int, path string, n_docs long, n_ids long").write.parquet(f"{folder}/files")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files in ``folder`` in order: ``number``, ``path``, ``n_docs``, ``n_ids`` and ``start``, the
    number of ids in the files before. One row per file, so one task can add them up."""
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder.rstrip('/')}/files")
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).cast("long"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in ``folder``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids``, the ids with the end id as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                starts = np.append(0, file.ends)
                at = 0
                while at < len(file.ends):  # documents of about a block at a time
                    stop = max(at + 1, int(np.searchsorted(file.ends, starts[at] + file.block_ids, "right")))
                    ids = file.ids(int(starts[at]), int(starts[stop]))
                    found = [x.tobytes() for x in np.split(ids, starts[at + 1 : stop] - starts[at])]
                    yield pa.record_batch([
                        pa.array(file.doc_ids[at:stop], pa.int64()), pa.array(start + starts[at:stop]),
                        pa.array(np.diff(starts[at : stop + 1])), pa.array(found, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    at = stop

    files = token_files(spark, folder).select("path", "start")
    return files.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
