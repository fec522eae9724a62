"""Finding licence texts in documents.

Texts are read in overlapping windows of several lengths.  MinHash bands of a
window retrieve the licence templates that may stand in it, and the exact share
of the template's shingles found there decides, together with the words that
tell versions apart.  Of templates that overlap, the most complete one counts.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.llm.common import worker_cached
from docdigest.llm.license_texts import LICENSE_TEXTS, VERSION_WORDS
from docdigest.llm.shingles import MEMO_WORDS, mixed, windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
#: Share of a template's shingles that a match needs, in percent.
CONTAINMENT = 80
#: Bands of one row each.  A window that covers a template is less than four times as long, so a whole
#: template is retrieved with probability 1 - 0.75 ** 32 = 0.9999 or more.
BANDS = 32

#: Punctuation and comment signs differ between copies of a licence and are ignored.
SIGNS = re.compile(r"[\W_]+")


class PlainWordHashes(dict):
    """64-bit hashes of the letters and digits of words, remembered; 0 for words without any."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        plain = SIGNS.sub("", word.decode("utf-8", "replace"))
        out = xxhash.xxh3_64_intdigest(plain.encode()) if plain else 0
        if len(word) <= 64:
            self[word] = out
        return out


def plain_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that have letters or digits, and where these stand among all words."""
    words = text.encode("utf-8", "replace").lower().split()
    known = worker_cached("plain word hashes", PlainWordHashes)
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    places = np.flatnonzero(hashes)
    return hashes[places], places


class TemplateIndex:
    """Licence templates by the MinHash bands of their shingles."""

    def __init__(self, templates: dict[str, str], version_words: dict[str, tuple[str, ...]]):
        self.names = sorted(templates)
        self.sets = [np.unique(windows(plain_words(templates[n])[0], SHINGLE_WORDS)) for n in self.names]
        self.needed = [[plain_words(phrase)[0] for phrase in version_words.get(n, ())] for n in self.names]
        self.all = np.unique(np.concatenate(self.sets))
        self.seeds = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        self.bands = [{} for _ in range(BANDS)]
        for number, own in enumerate(self.sets):
            for band, seed in zip(self.bands, self.seeds):
                band.setdefault(int(mixed(own ^ seed).min()), []).append(number)

    def scan(self, text: str) -> list[tuple[str, int, int, float]]:
        """Licences in a text: name, first word, words and the share of shingles found, in order of the text."""
        words, in_text = plain_words(text)
        shingles = windows(words, SHINGLE_WORDS)
        if not np.isin(shingles, self.all).any():
            return []
        candidates: set[tuple[int, int, int]] = set()
        longest = max(map(len, self.sets))
        hashes = [mixed(shingles ^ seed) for seed in self.seeds]
        length = 1
        while True:
            # Windows of ``2 * length`` shingles, each starting ``length`` after the last.
            starts = np.arange(0, len(shingles), length)
            fits = [i for i, own in enumerate(self.sets) if length // 2 < len(own) <= length]
            for band, values in zip(self.bands, hashes) if fits else ():
                least = np.minimum.reduceat(values, starts)
                least = np.minimum(least, np.append(least[1:], np.uint64(0xFFFFFFFFFFFFFFFF)))
                for at in np.flatnonzero(np.isin(least, np.fromiter(band, np.uint64, len(band)))):
                    candidates.update((i, int(starts[at]), 2 * length) for i in band[int(least[at])] if i in fits)
            if length >= longest:
                break
            length *= 2
        found: list[tuple[int, float, int, int, int]] = []
        for i, start, width in candidates:
            places = np.flatnonzero(np.isin(shingles[start:start + width], self.sets[i]))
            common = len(np.unique(shingles[start:start + width][places]))
            share = common / len(self.sets[i])
            if 100 * share >= CONTAINMENT:
                first, end = start + int(places[0]), min(start + int(places[-1]) + SHINGLE_WORDS, len(words))
                if all(windows(phrase, len(phrase))[0] in windows(words[first:end], len(phrase)) for phrase in self.needed[i]):
                    found.append((-common, -share, end - first, first, i))
        out: list[tuple[str, int, int, float]] = []
        taken: list[tuple[int, int]] = []
        # Of matches that overlap, the one with most shingles, then the most complete and then the shortest counts.
        for _, share, n_words, first, i in sorted(found):
            if not any(first < end and start < first + n_words for start, end in taken):
                taken.append((first, first + n_words))
                at = int(in_text[first])
                out.append((self.names[i], at, int(in_text[first + n_words - 1]) - at + 1, -share))
        return sorted(out, key=lambda r: (r[1], r[0]))


def _scan_column(templates: dict[str, str]):
    @F.arrow_udf("array<struct<license: string, first_word: int, n_words: int, containment: double>>")
    def scan(texts: pa.Array) -> pa.Array:
        index = worker_cached(("licence templates", tuple(sorted(templates.items()))),
                              lambda: TemplateIndex(templates, VERSION_WORDS))
        fields = [("license", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("containment", pa.float64())]
        return pa.array([[dict(zip(("license", "first_word", "n_words", "containment"), row)) for row in index.scan(t.as_py() or "")]
                         for t in texts], pa.list_(pa.struct(fields)))

    return scan


def scan_licenses(docs: DataFrame, templates: dict[str, str] = LICENSE_TEXTS, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Every licence text in every document.

    ``templates`` maps names to texts of five words or more.  Case,
    punctuation and comment signs are ignored.  Returns one row per match: ``key``, ``license``,
    ``first_word`` (from 0), ``n_words`` and ``containment``.  Null, empty and
    other texts without a licence give no row; repeated rows give theirs again.
    """
    return docs.select(F.col(key), F.explode(_scan_column(templates)(F.col(text))).alias("match")).select(key, "match.*")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence texts in the table ``documents``."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
