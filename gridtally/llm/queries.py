"""The operators of this package applied to a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.centroids import cluster_vectors
from gridtally.llm.divergence import audit_sources
from gridtally.llm.neighbours import nearest_neighbours
from gridtally.llm.packing import pack_documents
from gridtally.llm.pages import extract_main_text
from gridtally.llm.personal import BASE_KINDS, find_personal_data, train_span_model
from gridtally.llm.pieces import encode_documents, read_vocabulary
from gridtally.llm.quality import judge_quality
from gridtally.llm.sharding import shuffle_into_shards
from gridtally.llm.simhash import near_duplicate_groups
from gridtally.llm.substrings import remove_repeated_passages
from gridtally.llm.toxicity import score_toxicity, train_toxicity
from gridtally.llm.urls import judge_urls, labelled_urls
from gridtally.session import read_table

#: Verdict, then host and start of the path.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out_documents(column: str = "doc_id"):
    """True for a quarter of all ids, which no classifier learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that aren't held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out_documents())
    scored = score_toxicity(documents, train_toxicity(documents, labels))
    return scored.select("doc_id", held_out_documents().alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards, with a size and checksum of each text."""
    placed = shuffle_into_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), shards=24)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so, if one does."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, labelled_urls(spark)).select("page_id", "host", "path", "rule", "verdict", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, train_span_model(documents))

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(rows, rows.where("vec_id % 50 = 0"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as ids of a public vocabulary, and whether they decode to the same text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, read_vocabulary(tokenizer_path("piece_bpe_32k.model")))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses as repeats of earlier ones, and a digest of the words it keeps."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabulary of each source lies from the others of its language, and the terms that set it apart."""
    return audit_sources(read_table(spark, data_dir, "documents")).select(
        "lang", "source", "part", "item", "value", "rank")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster among 40, after five rounds of k-means."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
