"""A tiny corpus, dictionary and document with hand-computed answers."""

from __future__ import annotations

CORPUS_LINES = [
    ("c.txt", 1, "Cats chase mice."),
    ("c.txt", 2, "Dogs chase cats."),
    ("c.txt", 3, ""),
    ("c.txt", 4, "Birds sing."),
    ("c.txt", 5, "The and of."),
]
FORMS = [("cats", "cat"), ("mice", "mouse"), ("dogs", "dog"), ("birds", "bird")]
DOCUMENT = "Cats chase cats and mice and dogs. It is so. <b>Birds</b>   sing! Zebras graze. Dogs."

# lemma -> (vocab_id, doc_freq, idf, tf in the document, tfidf)
TERMS = {
    "cat": (0, 2, 0.510826, 2, 1.021651),
    "chase": (1, 2, 0.510826, 1, 0.510826),
    "bird": (2, 1, 0.916291, 1, 0.916291),
    "dog": (3, 1, 0.916291, 2, 1.832581),
    "mouse": (4, 1, 0.916291, 1, 0.916291),
    "sing": (5, 1, 0.916291, 1, 0.916291),
}
# sentence_pos -> (sentence_id, raw_score, lemma_count, score own, score positional)
SENTENCES = {
    0: (0, 2.345774, 4, 0.320010, 1.000000),
    2: (1, 1.295831, 2, 0.353553, 0.138103),
    4: (2, 1.832581, 1, 1.000000, 0.390613),
}
SINGULAR_VALUES = [2.820612, 1.295831, 0.951400]


def corpus_frame(spark):
    return spark.createDataFrame(CORPUS_LINES, "file_path string, line_no bigint, line string")


def forms_frame(spark):
    return spark.createDataFrame(FORMS, "form string, lemma string")


_MODELS = {}


def model(spark):
    from docdigest.operators.model import train_on_corpus

    if id(spark) not in _MODELS:
        _MODELS[id(spark)] = train_on_corpus(corpus_frame(spark), forms_frame(spark)).persisted()
    return _MODELS[id(spark)]


def documents(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4, "doc_id")
