"""From raw documents to packed training sequences, one written stage after another.

Every stage takes the documents that the stage before it kept, with the columns doc_id, text, lang,
source and n_chars. Any column may hold nulls, and different documents may share a doc_id: each of them
is judged on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqpanel.llm.jaccard_join import jaccard_components
from aqpanel.llm.language_id import UNKNOWN, identify
from aqpanel.llm.mixing import take_copies
from aqpanel.llm.packing import pack, tokenized_pieces, tokenizer_file
from aqpanel.llm.secret_scan import redact
from aqpanel.llm.storage import documents, stored
from aqpanel.runtime import join_lookup

# Share of a text's words that its main language must have at least.
CLEAR_LANGUAGE = 0.4
SEQUENCE_TOKENS = 1024
END_ID = 2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those in no clear language; fills in languages that are missing."""
    found = identify(docs, docs)
    clear = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= CLEAR_LANGUAGE))
    return clear.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def with_own_keys(docs: DataFrame) -> DataFrame:
    """`docs` with a column __key: the doc_id, or a hash of id and text where the id is null or repeated."""
    unclear = stored(docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
                     .select(F.col("doc_id").alias("__id"), F.lit(True).alias("__unclear")), "unclear_ids")
    return join_lookup(docs, unclear, F.col("doc_id").eqNullSafe(F.col("__id")), "left").select(
        *docs.columns, F.when(F.col("__unclear"), F.xxhash64(F.lit("key"), "doc_id", "text")).otherwise(F.col("doc_id")).alias("__key"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by similar five-word shingles, the one with the smallest id if ids are unique."""
    keyed = with_own_keys(docs)
    groups = jaccard_components(keyed.select(F.col("__key").alias("doc_id"), "text"), size=5, percent=80, count_links=False)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__key"))
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials inside the texts."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that sources have their share of words."""
    return take_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's pieces in sequences: doc_id, piece, start, length, sequence_id, offset.

    ids_crc32 is the checksum of a piece's token ids.
    """
    pieces = tokenized_pieces(docs, tokenizer_file(), END_ID, SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_similar),
    ("secret removal", remove_secrets),
    ("source mixing", mix),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
