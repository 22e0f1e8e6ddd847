"""Clean a folder's documents for training, then pack them into sequences.

Each stage takes (spark, docs, data_dir) and works on what the stage before it
kept.  All but the last return documents with their columns unchanged in name
and order, whatever the columns beside doc_id and text are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.packing import pack_documents
from gridtally.llm.personal import find_personal_data, train_span_model
from gridtally.llm.queries import held_out_documents, tokenizer_path
from gridtally.llm.simhash import without_near_duplicates
from gridtally.llm.storage import stored
from gridtally.llm.substrings import remove_repeated_passages
from gridtally.llm.toxicity import score_toxicity, train_toxicity
from gridtally.session import read_table


def _plain_names(docs: DataFrame) -> DataFrame:
    """``docs`` with columns that the stages don't read named by place, so that operators can't replace them."""
    return docs.select([F.col(f"`{c}`").alias(c if c in ("doc_id", "text") else f"own_{i}") for i, c in enumerate(docs.columns)])


def _own_names(changed: DataFrame, docs: DataFrame, text: str | None = None) -> DataFrame:
    """The columns of ``docs`` out of ``changed``; ``text`` names the column of new texts, whose lengths follow them."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")} if text else {}
    own = {c: F.col(c if c in ("doc_id", "text") else f"own_{i}") for i, c in enumerate(docs.columns)}
    return changed.select([new.get(c, own[c]).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    labels = read_table(spark, data_dir, "labels").where(~held_out_documents())
    scored = score_toxicity(_plain_names(docs), train_toxicity(docs.select("doc_id", "text"), labels))
    return _own_names(scored.where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id."""
    return without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    cut = remove_repeated_passages(_plain_names(docs))
    return _own_names(cut.where("n_removed < n_words or n_removed = 0"), docs, "kept_text")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each span of personal data in its place."""
    return _own_names(find_personal_data(_plain_names(docs), train_span_model(docs)), docs, "redacted")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents, as token ids with their places in training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the stored result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
