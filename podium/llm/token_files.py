"""Token ids in Arrow files that training reads without copying.

Documents are encoded in the order of their ids and laid end to end, and the
stream is cut into sequences of equal length.  Each task writes two files in
Arrow's random-access format:

- ``NAME.arrow``: one row for each sequence, with the fixed-size lists ``ids``
  and ``mask``.  The mask is 1 for an id and 0 for the padding that ends a file.
- ``NAME.documents.arrow``: ``doc_id``, ``start`` (its first id's place in the
  file's stream) and ``n_tokens``.

Fixed-size lists have no offsets, so a memory-mapped file gives any run of
sequences as a view of the mapped bytes.  A file counts only if the list of
files names it: what a failed or repeated task wrote is never read.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import staged

# Sequences in one record batch, most characters encoded at once, and most words (and parts of words) whose ids a worker remembers.
BATCH_SEQUENCES, BATCH_CHARACTERS, REMEMBERED_WORDS = 256, 1_000_000, 600_000
# Latin letters, then marks other than the apostrophe, which may belong to a short form such as 's.
LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or as an address such as ``hdfs://...``."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


class SequenceWriter:
    """Cuts a stream of ids into sequences of ``length`` and writes them to one file."""

    def __init__(self, sink, length: int, kind: pa.DataType):
        self._length, self._kind = length, kind
        self._schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.uint8(), length)})
        self._file = pa.ipc.new_file(sink, self._schema)
        self._waiting: list[np.ndarray] = []
        self._size = 0
        self.n_tokens = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._size += len(ids)
        self.n_tokens += len(ids)
        if self._size >= self._length * BATCH_SEQUENCES:
            self._write(self._size // self._length * self._length)

    def _write(self, size: int) -> None:
        """Write the first ``size`` of the waiting ids, padded to whole sequences."""
        stream = np.concatenate(self._waiting) if self._waiting else np.zeros(0, self._kind.to_pandas_dtype())
        padding = -size % self._length
        ids, mask = np.pad(stream[:size], (0, padding)), np.pad(np.ones(size, np.uint8), (0, padding))
        step = self._length * BATCH_SEQUENCES
        for i in range(0, len(ids), step):
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x[i:i + step]), self._length) for x in (ids, mask)]
            self._file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self._schema))
        self._waiting, self._size = [stream[size:]], len(stream) - size

    def close(self) -> None:
        if self._size:
            self._write(self._size)
        self._file.close()


class Coder:
    """Encodes texts with one tokenizer file (its JSON text).

    With ``by_word``, for tokenizers that drop white space and case and never
    join letters with marks, each word is encoded once and then remembered.
    Words that differ only in capitals or in the marks after them share that work.
    """

    def __init__(self, vocabulary: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._kind, self._by_word = id_type(vocabulary).to_pandas_dtype(), by_word
        self._code = np.dtype(self._kind).char
        self._known: dict[str, bytes] = {}
        self._known_parts: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for coded in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array(self._code, coded.ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if not self._by_word:
            yield from (np.frombuffer(ids, self._kind) for ids in self._encode(texts))
            return
        split = [text.replace("\n", " ").split(" ") for text in texts]
        known, known_parts = self._known, self._known_parts
        for table in (known, known_parts):
            if len(table) > REMEMBERED_WORDS:
                table.clear()
        parts = {}
        for word in set().union(*split).difference(known):
            plain = LETTERS_AND_MARKS.fullmatch(word)
            parts[word] = (plain[1].lower(), plain[2]) if plain else (word, "")
        new = list(set().union(*parts.values()).difference(known_parts))
        known_parts.update(zip(new, self._encode(new), strict=True))
        for word, (start, marks) in parts.items():
            known[word] = known_parts[start] + known_parts[marks] if marks else known_parts[start]
        for words in split:
            yield np.frombuffer(b"".join(map(known.__getitem__, words)), self._kind)


@lru_cache(maxsize=1)
def _coder(vocabulary: str, by_word: bool) -> Coder:
    """One coder for all tasks of a worker."""
    return Coder(vocabulary, by_word)


def id_type(vocabulary: str) -> pa.DataType:
    """The smallest unsigned type that holds every id of a vocabulary file (its JSON text)."""
    spec = json.loads(vocabulary)
    last = max([*spec["model"]["vocab"].values(), *[t["id"] for t in spec.get("added_tokens", [])]])
    return pa.uint16() if last < 1 << 16 else pa.uint32()


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Texts in runs of a bounded number of characters; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > BATCH_CHARACTERS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def write_token_files(docs: DataFrame, doc_id: str, text: str, vocabulary: str, end_id: int, folder: str,
                      length: int = 2048, by_word: bool = False) -> DataFrame:
    """Encode all documents and write them below ``folder``, in ascending order of ``doc_id`` (null first).

    ``vocabulary`` is the JSON text of a tokenizer file; ``end_id`` follows each document.
    Set ``by_word`` for a tokenizer that drops white space and case and parts letters from marks: it is then much faster.
    A null text is empty; bytes that are not UTF-8 become replacement characters.
    Rows with the same id are all written, in the order of their texts' hashes.
    Returns the list of files: ``part, name, n_documents, n_tokens, start``, where
    ``start`` counts the ids in the files before it.
    """
    kind = id_type(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        coder, end = _coder(shared.value, by_word), np.array([end_id], kind.to_pandas_dtype())
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:12]}"
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        index_schema = pa.schema([("doc_id", first.schema.field(0).type), ("start", pa.int64()), ("n_tokens", pa.int64())])
        n_documents = 0
        with (files.open_output_stream(f"{path}/{name}.arrow") as sink,
              files.open_output_stream(f"{path}/{name}.documents.arrow") as index_sink,
              pa.ipc.new_file(index_sink, index_schema) as index):
            out = SequenceWriter(sink, length, kind)
            while first is not None:
                starts, sizes = [], []
                texts = [(t or b"").decode("utf-8", "replace") for t in first.column(1).to_pylist()]
                for run in _groups(texts):
                    for ids in coder.encode(run):
                        starts.append(out.n_tokens)
                        out.add(ids)
                        out.add(end)
                        sizes.append(out.n_tokens - starts[-1])
                index.write_batch(pa.RecordBatch.from_arrays(
                    [first.column(0), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())], schema=index_schema))
                n_documents += len(texts)
                first = next((b for b in batches if b.num_rows), None)
            out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name],
                                          "n_documents": [n_documents], "n_tokens": [out.n_tokens]})

    data = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    # The last key only spreads copies of one row over several ranges.
    ranges = data.repartitionByRange(*order, F.rand(7)).sortWithinPartitions(*order)
    written = staged(ranges.mapInArrow(write, "part int, name string, n_documents long, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def open_sequences(folder: str, name: str) -> pa.Table:
    """The sequences of one file; on a local disk its columns are views of the mapped file."""
    files, path = open_folder(folder)
    source = f"{path}/{name}.arrow"
    local = isinstance(files, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(source) if local else files.open_input_file(source)).read_all()


def read_documents(files: DataFrame, folder: str, doc_id_type: str = "long") -> DataFrame:
    """Every document of the listed files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the ids,
    the end id included, as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                # The batches of a file hold its sequences one after the other, whole ones only.
                chunks = [c.flatten().to_numpy() for c in open_sequences(folder, name)["ids"].chunks]
                ends = np.cumsum([len(c) for c in chunks])
                storage, path = open_folder(folder)
                with storage.open_input_file(f"{path}/{name}.documents.arrow") as source:
                    index = pa.ipc.open_file(source)
                    for i in range(index.num_record_batches):
                        documents = index.get_batch(i)
                        yield from _with_ids(documents, start, chunks, ends)

    listed = files.select("name", "start", "part")
    spread = listed.repartitionByRange(max(listed.count(), 1), "part")
    return spread.select("name", "start").mapInArrow(
        read, f"doc_id {doc_id_type}, start long, n_tokens long, ids binary")


def _with_ids(documents: pa.RecordBatch, start: int, chunks: list[np.ndarray], ends: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of a file's index with their ids, in batches of a bounded number of ids (one document at least)."""
    firsts, sizes = documents.column(1).to_numpy(), documents.column(2).to_numpy()
    done = 0
    while done < len(sizes):
        upto = max(done + 1, int(np.searchsorted(np.cumsum(sizes[done:]), 4_000_000)) + done)
        ids = [_slice(chunks, ends, a, a + n).astype("<u4").tobytes()
               for a, n in zip(firsts[done:upto], sizes[done:upto], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [documents.column(0)[done:upto], pa.array(firsts[done:upto] + start), pa.array(sizes[done:upto]),
             pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])
        done = upto


def _slice(chunks: list[np.ndarray], ends: np.ndarray, a: int, b: int) -> np.ndarray:
    """Ids ``a`` to ``b`` of a stream kept in chunks; a view where one chunk holds them all."""
    i = int(np.searchsorted(ends, a, "right"))
    parts = []
    while a < b:
        first = ends[i] - len(chunks[i])
        upto = min(b, ends[i])
        parts.append(chunks[i][a - first:upto - first])
        a, i = upto, i + 1
    return parts[0] if len(parts) == 1 else np.concatenate(parts)
