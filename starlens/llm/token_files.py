"""Tokenised corpora as Arrow files of equal-length sequences.

The ids of all documents, each closed by an end id, form one long row in the order of the
documents. It is cut into sequences of equal length and written as Arrow IPC files: record
batches whose columns `tokens` and `mask` are fixed-size lists, so any sequence of a mapped file
is found by its number and read without copying. The last sequence of a file is filled up, and
its mask tells which places are real. A third column, `documents`, says which documents a
sequence holds: their id, how many of their ids lie in it, and whether they end there.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm.common import slices, table
from starlens.session import job_dir, new_run_id, pin

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 2
CACHE_CHARACTERS = 8_000_000


class Encoder:
    """Encodes whole texts with a byte-level BPE tokenizer, given as the text of its JSON file.

    Such a tokenizer never joins characters across a space that stands before a word, so the
    text can be cut there and each distinct word encoded once. Words that were seen lately are
    kept, up to a number of characters. A text in which a space is followed by white space or by
    the end is encoded as it is."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # Ġ stands for a space
        self.words: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array(self.dtype.char, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words that follow a space. None marks what is no word, where texts can't be cut.

        All words are encoded as one text, which costs less than one call for each, and its ids
        are cut where a space begins. Where special tokens swallow spaces, that is not possible."""
        self.held += sum(map(len, words))
        self.words.update((w, None) for w in words if not w or w[0].isspace())
        words = [w for w in words if w and not w[0].isspace()]
        data = self._ids(["".join([" " + w for w in words])])[0]
        cuts = np.flatnonzero(self.after_space[np.frombuffer(data, self.dtype)]) * self.dtype.itemsize
        if len(cuts) == len(words):
            cuts = [*cuts.tolist(), len(data)]
            self.words.update((w, data[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))
        else:
            self.words.update(zip(words, self._ids([" " + w for w in words])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian numbers of `dtype`."""
        cut = [text.split(" ") for text in texts]
        firsts = self._ids([words[0] for words in cut])
        if self.held > CACHE_CHARACTERS:
            self.words, self.held = {}, 0
        self._learn(list(set().union(*[words[1:] for words in cut]).difference(self.words)))
        out = []
        for text, first, words in zip(texts, firsts, cut):
            try:
                out.append(first + b"".join(map(self.words.__getitem__, words[1:])))
            except TypeError:
                out += self._ids([text])
        return out


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that they share its known words."""
    return Encoder(definition)


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes them to one Arrow file."""

    def __init__(self, path: str, dtype: np.dtype, length: int) -> None:
        self.dtype, self.length = dtype, length
        document = pa.struct({"doc_id": pa.int64(), "n_tokens": pa.int64(), "ends": pa.bool_()})
        self.schema = pa.schema({"tokens": pa.list_(pa.from_numpy_dtype(dtype), length),
                                 "mask": pa.list_(pa.bool_(), length), "documents": pa.list_(document)})
        files, name = _open(path)
        files.create_dir(os.path.dirname(name), recursive=True)
        self.stream = files.open_output_stream(name)
        self.file = pa.ipc.new_file(self.stream, self.schema)
        self.ids, self.rows, self.room, self.total = [], [[]], length, 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.ids.append(ids)
        left = len(ids) // self.dtype.itemsize
        self.total += left
        while left:
            if not self.room:
                self.rows.append([])
                self.room = self.length
            n = min(left, self.room)
            left, self.room = left - n, self.room - n
            self.rows[-1].append({"doc_id": doc_id, "n_tokens": n, "ends": not left})
        if len(self.rows) > SEQUENCES_PER_BATCH:
            self._write(len(self.rows) - 1)

    def _write(self, n: int) -> None:
        """Write the first `n` sequences in batches of equal size, the last one filled up."""
        data = np.frombuffer(b"".join(self.ids), self.dtype)
        flat = data[:n * self.length]
        self.ids, rows, self.rows = [data[n * self.length:].tobytes()], self.rows[:n], self.rows[n:]
        mask = np.arange(n * self.length) < len(flat)
        flat = np.pad(flat, (0, n * self.length - len(flat)))
        for at in range(0, n, SEQUENCES_PER_BATCH):
            part = slice(at * self.length, (at + SEQUENCES_PER_BATCH) * self.length)
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(flat[part]), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask[part]), self.length),
                pa.array(rows[at:at + SEQUENCES_PER_BATCH], self.schema.field("documents").type)], schema=self.schema))

    def close(self) -> int:
        """Write what is left and return the number of ids in the file."""
        if self.rows[0]:
            self._write(len(self.rows))
        self.file.close()
        self.stream.close()
        return self.total


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Encode `docs` in ascending order of id and write one file for each range of ids to
    `folder`, which all executors must share. Returns one row per file: `shard` (in the order of
    the ids), `path`, `n_tokens` and `start`, the number of ids in earlier files.

    NULL texts count as empty and consist of the end id alone; a NULL id comes first; repeated
    ids are documents of their own; an empty table gives no files. Each attempt of a task writes
    a file of its own name, and only the files of finished tasks are listed."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()  # executors need no copy of the file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, encoder = None, encoder_of(definition)
        end = np.array([end_id], encoder.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex[:12]}.arrow"
        for batch in batches:
            ids = batch["id"].to_pylist()
            writer = writer or SequenceWriter(path, encoder.dtype, length)
            for at, texts in slices(batch["text"]):
                for doc_id, data in zip(ids[at:], encoder.encode([t.decode() for t in texts])):
                    writer.add(doc_id, data + end)
        if writer:
            yield pa.record_batch({"shard": [shard], "path": [path], "n_tokens": [writer.close()]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    files = pin(rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(run, "shard long, path string, n_tokens long"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of one file in order, as (id, ids with the end id)."""
    files, name = _open(path)
    mapped = isinstance(files, pyarrow.fs.LocalFileSystem)
    with (pa.memory_map(name) if mapped else files.open_input_file(name)) as source:
        reader, parts = pa.ipc.open_file(source), []
        for k in range(reader.num_record_batches):
            batch = reader.get_batch(k)
            length = batch["tokens"].type.list_size
            ids = batch["tokens"].values.to_numpy()
            for row, documents in enumerate(batch["documents"].to_pylist()):
                at = row * length
                for d in documents:
                    parts.append(ids[at:at + d["n_tokens"]])
                    at += d["n_tokens"]
                    if d["ends"]:
                        yield d["doc_id"], np.concatenate(parts)
                        parts = []


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the listed files (`path`, `start`) back, one task for each: `id`, `start` (ids of all
    documents before it), `n_tokens` and `ids_crc32` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start, rows = file["start"], []
                for doc_id, ids in read_documents(file["path"]):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    start += len(ids)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["id", "start", "n_tokens", "ids_crc32"])

    dealt = files.select("path", "start").repartition(max(1, files.count()))
    return dealt.mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_index(docs: DataFrame) -> DataFrame:
    """Write `docs` as token files in a new folder beside the checkpoints and read them back:
    doc_id, start, n_tokens and ids_crc32 of every document."""
    folder = job_dir(docs.sparkSession, "token_files", new_run_id())
    return read_token_files(write_token_files(docs, folder, tokenizer_path())).withColumnRenamed("id", "doc_id")


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as it stands in the token files written from the documents table."""
    return token_index(table(spark, folder, "documents"))
