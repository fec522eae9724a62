"""Token ids in binary files with constant-time access by document key.

A store is a folder of shards.  A shard covers a range of keys and is a pair
of files: ``.ids`` holds the raw little-endian ids of its documents in
ascending key order, each closed by an end id; ``.idx`` holds a minimal perfect
hash of its keys and, for each slot, a fingerprint, an offset and a length.
The table returned by :func:`write_store` lists the documents and their shards.
Only files it names count, so those of failed or repeated tasks do no harm.
"""

from __future__ import annotations

import io
import re
import sys
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docdigest.llm.common import shared_path, stage, tokenizer_file, worker_cached
from docdigest.llm.shingles import mixed
from docdigest.llm.text_chunks import MEMO_LENGTH, ChunkMemo, chunks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END_ID = 0
ENTRIES = "key bigint, copy int, shard string, shard_no int, n_tokens bigint"


class PerfectHash:
    """A minimal perfect hash: ``n`` distinct 64-bit keys to the slots 0 to ``n - 1``.

    Keys are hashed into a bit array twice as large as their number.  Those
    that are alone at their place set its bit, the others go on to the next
    array.  A key's slot is the number of bits before its own.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes = [], []
        while len(keys):
            if len(sizes) > 200:
                raise ValueError("keys must be distinct")
            size = (2 * len(keys) + 63) // 64 * 64
            at = cls._places(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, np.uint64), np.array(sizes, np.int64))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1; an unknown key may get any slot."""
        out = np.full(len(keys), -1, dtype=np.int64)
        first = 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(out < 0)
            at = self._places(keys[open_], level, int(size)) + first
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[hit]] = (self.before[at >> 6] + lower)[hit]
            first += int(size)
        return out


def hashed_keys(keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """One number per row: the key and how many rows with the same key come before."""
    return mixed(keys.view(np.uint64)) + mixed(copies.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


class TextEncoder:
    """Whole texts to ids by a tokenizer file; chunks seen before are not encoded again."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.memo = ChunkMemo(lambda chunk: self._ids(chunk).tobytes())
        self.line_feed = int(self._ids("\n")[0])

    def _ids(self, text: str) -> np.ndarray:
        # This call leaves out the offsets of the tokens, which nobody needs here.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.dtype)

    def _learn(self, found: list[str]) -> None:
        """Encode those chunks that are a blank or a line feed and a word in one call, and remember them.

        They are parted by line feeds, which the tokenizer never joins with
        the blank and the word after them.
        """
        old = self.memo.old
        words = [c for c in found if c[:1] in (" ", "\n") and len(c) <= MEMO_LENGTH and c not in old and c.split() == [c[1:]]]
        if not words:
            return
        ids = self._ids("\n".join([c.removeprefix("\n") for c in words]))
        ends = np.flatnonzero(ids == self.line_feed) * ids.itemsize
        raw = ids.tobytes()
        starts = [0, *(ends + ids.itemsize).tolist()]
        feed = np.array([self.line_feed], self.dtype).tobytes()
        self.memo.keep_all({word: feed + raw[a:b] if word[0] == "\n" else raw[a:b]
                            for word, a, b in zip(words, starts, [*ends.tolist(), len(raw)], strict=True)})

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian numbers."""
        parts = chunks(text)
        known = self.memo
        self._learn([c for c in set(parts) if c not in known])
        return b"".join(map(self.memo.__getitem__, parts))


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Write the documents of one task, which come in key order, as one shard."""
    encoder = worker_cached(("text encoder", tokenizer), lambda: TextEncoder(tokenizer))
    system, root = open_folder(folder)
    number = TaskContext.get().partitionId()
    name = f"{number:06d}-{uuid.uuid4().hex}"
    width = np.dtype(encoder.dtype).itemsize
    end = np.array([END_ID], encoder.dtype).tobytes()
    keys, copies, lengths = [], [], []
    last, copy = object(), 0
    with system.open_output_stream(f"{root}/{name}.ids") as out:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                out.write(ids)
                copy = copy + 1 if key == last else 0
                last = key
                keys.append(key)
                copies.append(copy)
                lengths.append(len(ids) // width)
    if not keys:
        return
    hashed = hashed_keys(np.array([k or 0 for k in keys], np.int64),
                         np.array([2 * c + (k is None) for k, c in zip(keys, copies)], np.int64))
    index = PerfectHash.build(hashed)
    slots = index.slots(hashed)
    columns = {"length": np.array(lengths, np.int64), "fingerprint": (mixed(hashed) >> np.uint64(32)).astype(np.uint32)}
    columns["offset"] = np.cumsum(columns["length"]) - columns["length"]
    packed = io.BytesIO()
    np.savez(packed, bits=index.bits, sizes=index.sizes, dtype=encoder.dtype,
             **{n: c[np.argsort(slots)] for n, c in columns.items()})
    with system.open_output_stream(f"{root}/{name}.idx") as out:
        out.write(packed.getvalue())
    yield pa.RecordBatch.from_pydict({
        "key": pa.array(keys, pa.int64()), "copy": pa.array(copies, pa.int32()), "shard": [name] * len(keys),
        "shard_no": pa.array([number] * len(keys), pa.int32()), "n_tokens": pa.array(lengths, pa.int64())})


def write_store(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and write the store in ``folder``, which all machines must share.

    Keys are whole numbers.  A null text counts as empty and still gets its
    end id.  Null keys come first; rows that repeat a key stay side by side,
    in a fixed order, as copies 0, 1, 2 and so on.  Returns the entries: ``key``,
    ``copy``, ``shard``, ``shard_no`` and ``n_tokens`` with the end id.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    system, root = open_folder(folder)
    system.create_dir(root)
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return stage(rows.repartitionByRange(n, "key").sortWithinPartitions("key", F.xxhash64("text"))
                 .mapInArrow(lambda b: _write_shard(b, folder, tokenizer), ENTRIES), "store-entries")


class Shard:
    """One shard, opened for reading."""

    def __init__(self, folder: str, name: str):
        system, root = open_folder(folder)
        with system.open_input_stream(f"{root}/{name}.idx") as file:
            parts = np.load(io.BytesIO(file.read()))
            self.columns = {n: parts[n] for n in ("length", "fingerprint", "offset")}
            self.index, self.dtype = PerfectHash(parts["bits"], parts["sizes"]), np.dtype(str(parts["dtype"]))
        self.file = system.open_input_file(f"{root}/{name}.ids")

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset and length of each document, -1 where the fingerprint shows that it isn't here."""
        slots = self.index.slots(hashed)
        known = (slots >= 0) & (self.columns["fingerprint"][slots] == (mixed(hashed) >> np.uint64(32)).astype(np.uint32))
        return tuple(np.where(known, self.columns[n][slots], -1) for n in ("offset", "length"))

    def read(self, offset: int, length: int) -> np.ndarray:
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at(length * width, offset * width), self.dtype)


def _fetch(batches: Iterator[pa.RecordBatch], folder: str, digest: bool) -> Iterator[pa.RecordBatch]:
    opened: tuple[str, Shard] | None = None
    for batch in batches:
        keys, copies, shards = (batch.column(i).to_pylist() for i in range(3))
        hashed = hashed_keys(np.array([k or 0 for k in keys], np.int64),
                             np.array([2 * c + (k is None) for k, c in zip(keys, copies)], np.int64))
        offsets, found = np.zeros(len(keys), np.int64), []
        starts = [i for i in range(len(keys)) if i == 0 or shards[i] != shards[i - 1]]
        for a, b in zip(starts, [*starts[1:], len(keys)]):
            if opened is None or opened[0] != shards[a]:
                opened = shards[a], Shard(folder, shards[a])
            offsets[a:b], lengths = opened[1].find(hashed[a:b])
            for offset, length in zip(offsets[a:b].tolist(), lengths.tolist()):
                ids = opened[1].read(offset, length) if length >= 0 else None
                if digest and ids is not None:
                    found.append((len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                else:
                    found.append(ids if ids is None else ids.astype(np.int32))
        head = {"key": batch.column(0), "shard": batch.column(2), "offset": pa.array(offsets)}
        if digest:
            yield pa.RecordBatch.from_pydict(head | {"n_tokens": pa.array([x[0] for x in found], pa.int64()),
                                                     "ids_crc32": pa.array([x[1] for x in found], pa.int64())})
        else:
            yield pa.RecordBatch.from_pydict(head | {"token_ids": pa.array(found, pa.list_(pa.int32()))})


def look_up(keys: DataFrame, entries: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Token ids of the documents named in ``keys``; null for those that the store lacks.

    Each key is sent to the shard whose range holds it; there the hash gives
    its place at once.  Of rows that repeat a key, the first is read.
    """
    ranges = entries.groupBy("shard").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    wanted = keys.select(F.col(key).cast("bigint").alias("wanted"))
    # One row per shard: no more than the partitions of the job that wrote them.
    routed = wanted.join(F.broadcast(ranges), F.col("wanted").between(F.col("low"), F.col("high")), "left")
    found = (routed.filter("shard is not null").select(F.col("wanted").alias("key"), F.lit(0).alias("copy"), "shard")
             .sortWithinPartitions("shard")
             .mapInArrow(lambda b: _fetch(b, folder, False), "key bigint, shard string, offset bigint, token_ids array<int>"))
    missing = routed.filter("shard is null").select("wanted", F.lit(None).cast("array<int>").alias("token_ids"))
    return found.select(F.col("key").alias(key), "token_ids").unionByName(missing.withColumnRenamed("wanted", key))


def store_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the table ``documents``, read every document back through the index and return digests."""
    folder = shared_path(spark, "token-store")
    entries = write_store(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_file("byte_bpe_50k.json"))
    # One row per shard.
    before = Window.orderBy("shard_no").rowsBetween(Window.unboundedPreceding, -1)
    shards = entries.groupBy("shard", "shard_no").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    read = entries.select("key", "copy", "shard").mapInArrow(
        lambda b: _fetch(b, folder, True), "key bigint, shard string, offset bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(F.broadcast(shards), "shard").select(
        F.col("key").alias("doc_id"), (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
