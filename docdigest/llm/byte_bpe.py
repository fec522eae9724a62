"""Byte-level BPE encoding and decoding in linear time.

Encoding does not replay merges.  An Aho-Corasick automaton over the
vocabulary finds every token that occurs in a piece of text (bytes are mapped
to the characters of Latin-1, which the automaton takes).  The tokens of the
piece are then chosen from left to right, the longest first.  A token may
follow another only if merging the bytes of the two would give back exactly
these two; where no token fits, the last choice is taken back.  Sequences in
which all neighbours are compatible are exactly those that the merges produce.
"""

from __future__ import annotations

import base64
import sys

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.llm.common import tokenizer_file, worker_cached
from docdigest.llm.text_chunks import ChunkMemo

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The split pattern that belongs to the rank files.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pairs of neighbours that a worker remembers, each as one number.
MEMO_PAIRS = 500_000


class BytePairCodec:
    """Encodes text to token ids by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.ranks = ranks
        self.vocabulary = {i: t for t, i in ranks.items()}
        self.split = regex.compile(pattern).findall
        # Tokens that merging can produce; others stand only for a whole piece.
        made = {t: i for t, i in ranks.items() if len(t) == 1 or self.merge(t) == [i]}
        self.automaton = ahocorasick.Automaton()
        #: For each token the longest other token that it starts with.
        self.shorter: dict[int, int | None] = {}
        for token, i in made.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), i))
            self.shorter[i] = next((made[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in made), None)
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        # Chunks and their pieces share one memory: a piece that stands alone is encoded alike.
        self.memo = ChunkMemo(self._encode_chunk)

    def merge(self, text: bytes) -> list[int]:
        """Merge a short text step by step, lowest rank first: what "compatible" is defined by."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            found = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best == 1 << 60:
                break
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoded piece."""
        pair = left << 32 | right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= MEMO_PAIRS:
                self.pairs.clear()
            known = self.merge(self.vocabulary[left] + self.vocabulary[right]) == [left, right]
            self.pairs[pair] = known
        return known

    def _encode_chunk(self, chunk: str) -> bytes:
        pieces = self.split(chunk)
        if len(pieces) != 1:
            return b"".join(map(self.memo.__getitem__, pieces))
        text = chunk.encode("utf-8")
        whole = self.ranks.get(text)
        return np.array([whole] if whole is not None else self.backtrack(text), dtype="<u4").tobytes()

    def backtrack(self, text: bytes) -> list[int]:
        """Tokens of one piece.

        Each position is given up at most once (``dead``), so the work grows
        with the length of the piece.
        """
        longest = [0] * len(text)
        for end, (length, token) in self.automaton.iter(text.decode("latin-1")):
            longest[end + 1 - length] = token  # of matches with the same start, the longest comes last
        vocabulary, compatible, shorter = self.vocabulary, self.compatible, self.shorter
        chosen: list[int] = []
        at, dead = 0, set()
        token = longest[0]
        while at < len(text):
            while token is not None:
                end = at + len(vocabulary[token])
                if end not in dead and (not chosen or compatible(chosen[-1], token)):
                    break
                token = shorter[token]
            if token is not None:
                chosen.append(token)
                at = end
                token = longest[at] if at < len(text) else None
            else:
                dead.add(at)
                last = chosen.pop()
                at -= len(vocabulary[last])
                token = shorter[last]
        return chosen

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, without special tokens."""
        return np.frombuffer(self.memo.encoded(text), dtype="<u4")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def _codec(path: str) -> BytePairCodec:
    return worker_cached(("byte-pair codec", path), lambda: BytePairCodec(read_ranks(path)))


def _vocabulary(path: str) -> dict[int, bytes]:
    return worker_cached(("vocabulary", path), lambda: {i: t for t, i in read_ranks(path).items()})


def encode_column(ranks_file: str):
    """A column function from text to the array of its token ids; null has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks_file)
        ids = [codec.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate(ids) if ids else np.zeros(0, "<u4")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int32)))

    # So that the optimizer doesn't encode again where the ids are used twice.
    return encode.asNondeterministic()


def decode_column(ranks_file: str):
    """A column function from an array of token ids to the bytes they stand for; null stays null."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = _vocabulary(ranks_file).__getitem__
        return pa.array([b"".join(map(token, x.values.to_pylist())) if x.is_valid else None for x in ids], pa.binary())

    return decode


def encode_texts(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: ``key`` and ``token_ids``, one row per input row.

    A null or empty text gives an empty array.  Other columns are not read.
    """
    return docs.select(F.col(key), encode_column(ranks_file)(F.col(text)).alias("token_ids"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the table ``documents``, decode the ids again and return digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return ids.withColumn("decoded", decode_column(ranks)("token_ids")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
