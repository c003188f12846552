"""Token ids in Arrow files of equal-length sequences.

All documents' ids, each document closed by an end id, form one stream in ascending
document order, cut into sequences of a fixed length. A file holds record batches of
three columns: ``ids`` and two masks as fixed-size lists, and the documents that end
in each sequence. ``mask`` is false for padding after a file's last token, ``ends`` is
true at each document's last token. Fixed-size lists lie end to end in memory, so a
reader maps the file and takes sequence ``i`` without copying or decoding.
"""

from __future__ import annotations

import json
import string
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.llm.stored import stored
from gridmix.llm.token_alignment import byte_characters

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
# Encodings of words that a task keeps; the store starts anew beyond this many.
KNOWN_WORDS = 400_000
# Marks that form one piece when they follow a word; an apostrophe may start a piece of its own.
MARKS = string.punctuation.replace("'", "")


class TextEncoder:
    """Token ids of texts from a ``tokenizers`` file.

    Vocabularies that drop white space (``by_word``) encode each space-separated word
    on its own, so a word's ids are found once and then looked up. Texts that spell
    one of the special tokens are always encoded whole.
    """

    def __init__(self, path: str, by_word: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.by_word = by_word
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.characters = {byte: c for c, byte in byte_characters().items()}
        self.known: dict[str, bytes] = {"": b""}

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of one word.

        Words of Latin letters, marks at their end apart, skip the tokenizer's normaliser and
        splitter, which would only lower-case them and write their bytes as characters.
        """
        body = word.rstrip(MARKS)
        low = body.lower()
        if not low.isalpha() or not (low.isascii() or max(body) < "\u0180"):
            return self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        known = self.known
        if low not in known:
            known[low] = self._spelt(low if low.isascii() else "".join(map(self.characters.__getitem__, low.encode())))
        if len(body) == len(word):
            return known[low]
        marks = word[len(body):]
        if marks not in known:
            known[marks] = self._spelt(marks)
        return known[low] + known[marks]

    def _spelt(self, characters: str) -> bytes:
        return self._packed([t.id for t in self.model.tokenize(characters)])

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        words, known = text.replace("\n", " ").split(" "), self.known
        for word in set(words).difference(known):
            known[word] = self._word(word)
        packed = b"".join(map(known.__getitem__, words))
        if len(known) > KNOWN_WORDS:
            self.known = {"": b""}
        return np.frombuffer(packed, self.dtype)


def _flush(writer, schema: pa.Schema, ids: np.ndarray, mask: np.ndarray, ends: np.ndarray, docs: list, length: int) -> None:
    per_row = ends.reshape(-1, length).sum(axis=1)
    where = pa.array(np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32))
    writer.write_batch(pa.record_batch([
        pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
        pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        pa.FixedSizeListArray.from_arrays(pa.array(ends), length),
        pa.ListArray.from_arrays(where, pa.array(docs, pa.int64())),
    ], schema=schema))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, length: int = SEQUENCE_TOKENS,
                      by_word: bool = False) -> DataFrame:
    """Encode ``doc_id``, ``text`` and write one file for each range of document ids below ``folder``.

    ``folder`` is a URI that all executors reach. A task writes under a name of its
    own and moves the whole file into place, so a repeated task changes nothing.
    NULL texts are empty and hold the end id alone; rows with equal ids stand in order
    of their texts, NULL ids first. Returns the list of files: ``part``, ``file``,
    ``n_docs``, ``n_tokens``; it is also kept as a table below the folder.
    """
    pafs.FileSystem.from_uri(folder)[0].create_dir(pafs.FileSystem.from_uri(folder)[1], recursive=True)

    def run(batches):
        encoder = TextEncoder(tokenizer_path, by_word)
        store, root = pafs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}.arrow"
        part = f"{root}/.{name}.{task.taskAttemptId()}"
        bits = pa.list_(pa.bool_(), length)
        schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(encoder.dtype), length), "mask": bits, "ends": bits, "documents": pa.list_(pa.int64())},
                           metadata={"layout": json.dumps({"length": length, "end_id": end_id, "batch": BATCH_SEQUENCES})})
        full = length * BATCH_SEQUENCES
        ids, ends, docs, held, n_docs, n_tokens = [], [], [], 0, 0, 0
        writer = None
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if writer is None:
                    sink = store.open_output_stream(part)
                    writer = pa.ipc.new_file(sink, schema)
                own = np.append(encoder.encode(text.as_py() or ""), encoder.dtype.type(end_id))
                end = np.zeros(len(own), bool)
                end[-1] = True
                n_docs, n_tokens = n_docs + 1, n_tokens + len(own)
                ids.append(own), ends.append(end), docs.append(doc_id.as_py())
                held += len(own)
                if held >= full:
                    all_ids, all_ends = np.concatenate(ids), np.concatenate(ends)
                    while len(all_ids) >= full:
                        n = int(all_ends[:full].sum())
                        _flush(writer, schema, all_ids[:full], np.ones(full, bool), all_ends[:full], docs[:n], length)
                        all_ids, all_ends, docs = all_ids[full:], all_ends[full:], docs[n:]
                    ids, ends, held = [all_ids], [all_ends], len(all_ids)
        if writer is None:
            return
        if held:
            pad = -held % length
            mask = np.arange(held + pad) < held
            _flush(writer, schema, np.concatenate([*ids, np.zeros(pad, encoder.dtype)]), mask,
                   np.concatenate([*ends, np.zeros(pad, bool)]), docs, length)
        writer.close()
        sink.close()
        store.move(part, f"{root}/{name}")
        yield pa.record_batch([pa.array([task.partitionId()], pa.int64()), pa.array([name]), pa.array([n_docs], pa.int64()), pa.array([n_tokens], pa.int64())],
                              ["part", "file", "n_docs", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(run, "part long, file string, n_docs long, n_tokens long")
    files.write.parquet(f"{folder.rstrip('/')}/files")
    return docs.sparkSession.read.parquet(f"{folder.rstrip('/')}/files")


class TokenFile:
    """Random access to the sequences of one local file, mapped into memory."""

    def __init__(self, path: str):
        self.reader = pa.ipc.open_file(pa.memory_map(path))
        self.layout = json.loads(self.reader.schema.metadata[b"layout"])
        last = self.reader.num_record_batches - 1
        self.rows = last * self.layout["batch"] + self.reader.get_batch(last).num_rows if last >= 0 else 0

    def __len__(self) -> int:
        return self.rows

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids of sequence ``i``, as a view of the file, and its mask."""
        if not 0 <= i < self.rows:
            raise IndexError(i)
        batch = self.reader.get_batch(i // self.layout["batch"])
        row, n = i % self.layout["batch"], self.layout["length"]
        return (batch.column("ids").values.slice(row * n, n).to_numpy(zero_copy_only=True), batch.column("mask").values.slice(row * n, n))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find every document again in the files of ``folder``.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` with
    the end id, and ``ids_crc32`` of its ids as little-endian 32-bit integers. A file is
    read batch by batch, so a document longer than memory passes too.
    """
    files = spark.read.parquet(f"{folder.rstrip('/')}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base")), "token-file-starts")

    def run(batches):
        store, root = pafs.FileSystem.from_uri(folder)
        for rows in batches:
            for row in rows.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as source:
                    reader = pa.ipc.open_file(source)
                    start, size, crc = row["base"], 0, 0
                    for b in range(reader.num_record_batches):
                        batch = reader.get_batch(b)
                        ids = batch.column("ids").flatten().to_numpy().astype("<u4")
                        ends = np.flatnonzero(batch.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
                        used = int(np.count_nonzero(batch.column("mask").flatten().to_numpy(zero_copy_only=False)))
                        out, at = ([], [], []), 0
                        for end in ends:
                            crc, size = zlib.crc32(ids[at:end], crc), size + int(end) - at
                            out[0].append(start), out[1].append(size), out[2].append(crc)
                            start, size, crc, at = start + size, 0, 0, int(end)
                        crc, size = zlib.crc32(ids[at:used], crc), size + used - at
                        yield pa.record_batch([batch.column("documents").flatten(), *(pa.array(x, pa.int64()) for x in out)],
                                              ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, placed.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
