"""docdigest: extractive summaries of whole tables of text on Spark.

The library learns a vocabulary and IDF weights from a training corpus, then
for every document of a table ranks its sentences by TF-IDF with a length
penalty and emits summaries, keywords, latent concepts and evaluation
statistics.  Every operator takes and returns DataFrames.
"""

from docdigest.operators.abstractive import summarize_abstractive
from docdigest.operators.model import SummaryModel, model_terms, prepare_corpus, train_model, train_on_corpus
from docdigest.operators.scoring import DocumentScorer, keywords, rank_sentences, summarize, summary_budget
from docdigest.sources.files import read_article_files, read_corpus_files
from docdigest.sources.models import load_model, load_or_train, save_model
from docdigest.sources.results import write_results

__all__ = [
    "DocumentScorer",
    "keywords",
    "rank_sentences",
    "summarize",
    "SummaryModel",
    "load_model",
    "load_or_train",
    "model_terms",
    "prepare_corpus",
    "read_article_files",
    "read_corpus_files",
    "save_model",
    "summarize_abstractive",
    "summary_budget",
    "train_model",
    "train_on_corpus",
    "write_results",
]
