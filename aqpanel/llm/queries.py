"""The corpus operators over a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqpanel.llm.centroids import cluster
from aqpanel.llm.importance import resample
from aqpanel.llm.jaccard_join import jaccard_components
from aqpanel.llm.language_id import fold, identify
from aqpanel.llm.language_model import score_texts
from aqpanel.llm.mixing import mix_sources
from aqpanel.llm.packing import pack, tokenized_pieces, tokenizer_file
from aqpanel.llm.quality import quality_verdicts
from aqpanel.llm.secret_scan import find_secrets
from aqpanel.llm.sharding import place
from aqpanel.llm.storage import documents
from aqpanel.llm.toxicity import learn, score_toxicity
from aqpanel.tables import read_table


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return jaccard_components(documents(spark, tables_dir), size=4, percent=85)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document: 96 shards, of which every fourth takes a double share."""
    shards = {f"shard-{i:03d}": 2 if i % 4 == 0 else 1 for i in range(96)}
    return place(documents(spark, tables_dir).select("doc_id", "source", F.length("text").alias("n_chars")), shards)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of half as many words again as the corpus has, with sources weighted 3, 1, 2 in turn."""
    mixed = mix_sources(documents(spark, tables_dir), weights=(3, 1, 2), percent=150, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    pieces = tokenized_pieces(documents(spark, tables_dir), tokenizer_file(), end_id=2, capacity=1024)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: how many of the three main kinds, and all spans found."""
    spans = F.col("secrets")
    of = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    listed = lambda found: F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return find_secrets(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(spans).alias("spans"))


def documents_to_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every document, by base rules and by distance within language and source."""
    return quality_verdicts(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance",
        "n_lines", "n_upper", "n_marks", "n_digits")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = documents(spark, tables_dir)
    held_out = fold(F.col("doc_id"), 4) == 2
    return identify(docs.select("doc_id", "text"), docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_words")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from nine of ten folds."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 10) == 0
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four of five folds of the labelled ones."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_terms", "n_quoted")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws 5% of the documents with 20 words or more, by how much they resemble the benchmark texts."""
    drawn = resample(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), percent=5, least_words=20, seed=42)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding: 16 centroids, moved three times."""
    return cluster(read_table(spark, tables_dir, "embeddings"), clusters=16, rounds=3, size=64, seed=1)
