"""Saving, loading and choosing a model: load a saved one or train a new one.

A saved model is a folder with Parquet tables: ``terms`` (the vocabulary and
weights), ``dictionary`` (the clean form dictionary, when the model has one),
``stop_words`` (when groups of texts have their own) and ``settings`` (one row
of preparation settings as JSON, written last).  Scoring with a reloaded model
prepares text exactly as training did.
"""

from __future__ import annotations

import datetime as _dt
import json
import os

from pyspark.sql import DataFrame, SparkSession

from docdigest.functions.text import TOKEN_CHARACTERS
from docdigest.operators.model import DEFAULT_VOCAB_SIZE, SummaryModel, train_on_corpus
from docdigest.sources.files import read_corpus_files


def model_folder_name(now: _dt.datetime | None = None) -> str:
    """Folder name for a new model: the local time, colons written as dashes."""
    stamp = (now or _dt.datetime.now()).isoformat(timespec="seconds")
    return stamp.replace(":", "-")


def save_model(model: SummaryModel, models_dir: str | None, name: str | None = None) -> str | None:
    """Write ``model`` to ``<models_dir>/<name>``, overwriting; None without a folder."""
    if not models_dir:
        return None
    path = os.path.join(models_dir, name or model_folder_name())
    model.terms.write.mode("overwrite").parquet(os.path.join(path, "terms"))
    if model.dictionary is not None:
        model.dictionary.write.mode("overwrite").parquet(os.path.join(path, "dictionary"))
    if model.group_stop_words is not None:
        model.group_stop_words.write.mode("overwrite").parquet(os.path.join(path, "stop_words"))
    settings = dict(model.settings(), dictionary_rows=model.dictionary_rows)
    spark = model.terms.sparkSession
    spark.createDataFrame([(json.dumps(settings),)], "settings string").write.mode("overwrite").parquet(
        os.path.join(path, "settings")
    )
    return path


def load_model(spark: SparkSession, path: str) -> SummaryModel:
    """Read a model written by ``save_model``, with its preparation settings."""
    raw = spark.read.parquet(os.path.join(path, "settings")).head()
    if raw is None:
        raise ValueError(f"no settings found in saved model {path}")
    settings = json.loads(raw["settings"])
    dictionary = spark.read.parquet(os.path.join(path, "dictionary")) if settings["has_dictionary"] else None
    group = settings.get("group")
    return SummaryModel(
        terms=spark.read.parquet(os.path.join(path, "terms")),
        dictionary=dictionary,
        dictionary_rows=settings.get("dictionary_rows"),
        vocab_size=settings["vocab_size"],
        stop_words=tuple(settings["stop_words"]),
        markup_patterns=tuple(settings["markup_patterns"]),
        unit=settings["unit"],
        token_characters=settings.get("token_characters", TOKEN_CHARACTERS),
        group=group,
        group_stop_words=spark.read.parquet(os.path.join(path, "stop_words")) if group else None,
    )


def load_or_train(spark: SparkSession, model_path: str | None = None, corpus: DataFrame | str | None = None,
                  models_dir: str | None = None, forms: DataFrame | None = None,
                  vocab_size: int = DEFAULT_VOCAB_SIZE, unit: str = "line") -> SummaryModel:
    """Return a model: a given ``model_path`` wins; otherwise train on ``corpus``.

    ``corpus`` is either a DataFrame of corpus lines (``file_path, line_no,
    line``) or a folder read with ``read_corpus_files``.  A trained model is
    saved under ``models_dir`` when one is given.  With neither a model path
    nor a corpus the call fails with ``ValueError``.
    """
    if model_path:
        return load_model(spark, model_path)
    if corpus is None:
        raise ValueError("load_or_train needs a model path or a corpus to train on")
    lines = read_corpus_files(spark, corpus) if isinstance(corpus, str) else corpus
    model = train_on_corpus(lines, forms, vocab_size=vocab_size, unit=unit)
    saved = save_model(model, models_dir)
    return load_model(spark, saved) if saved else model
