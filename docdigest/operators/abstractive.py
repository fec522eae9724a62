"""Abstractive summaries from a caller-supplied text-to-text model.

The model is never shipped with the library: the caller passes a factory
that returns ``generate(prompt, max_length) -> str``.  Each task builds the
model once and feeds it Arrow batches through ``mapInPandas``, so loading
cost is paid per task, not per row, and the documents stay distributed.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docdigest.functions.text import shrink_whitespace

DEFAULT_PREFIX = "summarize:"
DEFAULT_MAX_OUTPUT_LENGTH = 600

Generator = Callable[[str, int], str]

# Ship this module's task functions by value, so executors run them without
# having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def summarize_abstractive(docs: DataFrame, key: str, make_generator: Callable[[], Generator], text: str = "text",
                          prefix: str = DEFAULT_PREFIX,
                          max_output_length: int = DEFAULT_MAX_OUTPUT_LENGTH) -> DataFrame:
    """``key, summary``: the model's whole output for ``prefix`` + shrunk text.

    ``max_output_length`` is a limit for the generator, which gets it with
    every prompt and ends its text accordingly; the result is never cut.
    Null texts give a null summary without calling the model.
    """
    prompts = docs.select(
        key, F.when(F.col(text).isNull(), F.lit(None)).otherwise(
            F.concat_ws(" ", F.lit(prefix), shrink_whitespace(text))).alias("_prompt")
    )
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = make_generator()
        for pdf in batches:
            out = [None if p is None else generate(p, max_output_length)
                   for p in pdf["_prompt"]]
            yield pd.DataFrame({key: pdf[key], "summary": out})

    return prompts.mapInPandas(run, schema=f"{key} {key_type}, summary string")
