"""A saved model that grows by new corpus collections.

Besides its vocabulary the model keeps the counts of every lemma, those beyond
the vocabulary cap too, and a register of the collections that it covers.
Counts can be added up in any order, so a new collection is read alone and
merged; earlier ones are not read again.

Each addition writes a new version, ``<path>/version=<number>``, which is itself
a saved model.  A version counts once its settings, written last, are there, so
a job that stops midway leaves the model as it was.  Versions are never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docdigest.operators.model import (
    DEFAULT_VOCAB_SIZE, LINE_KEYS, SummaryModel, fit_idf, fit_vocabulary, lemma_statistics, prepare_corpus, prepare_dictionary,
    training_line_keys, unit_lemma_counts,
)
from docdigest.operators.util import finished_folders
from docdigest.sources.models import load_model, save_model

COLLECTIONS = "collection string, n_units bigint"


class GrowingModel:
    """The model under ``path``, on which one job works at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def version(self) -> int:
        """Number of the latest complete version; 0 when there is none."""
        found = finished_folders(self.spark, self.path, "settings/_SUCCESS")
        return max((int(name.partition("=")[2]) for name in found if name.startswith("version=")), default=0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def load(self) -> SummaryModel:
        """The latest version, ready for scoring."""
        version = self.version()
        if not version:
            raise ValueError(f"no model has been saved under {self.path}")
        return load_model(self.spark, self._folder(version))

    def collections(self) -> DataFrame:
        """The collections that the model covers, with their numbers of training lines."""
        version = self.version()
        if not version:
            return self.spark.createDataFrame([], COLLECTIONS)
        return self.spark.read.schema(COLLECTIONS).parquet(f"{self._folder(version)}/collections")

    def add(self, collection: str, lines: DataFrame, forms: DataFrame | None = None,
            vocab_size: int = DEFAULT_VOCAB_SIZE) -> bool:
        """Merge the training lines of a new ``collection`` and save the result; False if the model covers it already.

        ``lines`` has ``file_path``, ``line_no`` and ``line``.  The form dictionary
        ``forms`` and the vocabulary cap are set by the first collection; later
        ones are prepared in the same way.
        """
        before = self.version()
        covered = self.collections()
        if covered.where(F.col("collection") == collection).head():
            return False
        if before:
            model = self.load()
        else:
            dictionary, rows = prepare_dictionary(forms)
            model = SummaryModel(terms=covered, dictionary=dictionary, dictionary_rows=rows, vocab_size=vocab_size)
        counts = lemma_statistics(unit_lemma_counts(
            prepare_corpus(lines), LINE_KEYS, model.dictionary, model.dictionary_rows, model.stop_words))
        n_units = training_line_keys(lines).select(F.lit(collection).alias("collection"), F.count(F.lit(1)).alias("n_units"))
        if before:
            counts = counts.unionByName(self.spark.read.parquet(f"{self._folder(before)}/counts")).groupBy("lemma").agg(
                F.sum("term_count").alias("term_count"), F.sum("doc_freq").alias("doc_freq"))
        folder = self._folder(before + 1)
        n_units.unionByName(covered).write.mode("overwrite").parquet(f"{folder}/collections")
        counts.write.mode("overwrite").parquet(f"{folder}/counts")

        stored = self.spark.read.parquet(f"{folder}/counts")
        total = self.spark.read.schema(COLLECTIONS).parquet(f"{folder}/collections").select(F.sum("n_units"))
        model.terms = fit_idf(fit_vocabulary(stored, model.vocab_size), total).drop("m")
        save_model(model, self.path, name=f"version={before + 1}")
        return True
