"""From raw documents to packed training sequences.

The stages run one after the other, each on all that the one before it kept: documents
without any language go, repeated multi-line chunks are cut out, one document of each group of near
duplicates stays, sources are mixed to their weights, and the result is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm import language, line_dedup, mixing, packing, simhash
from tabreg.llm.tables import read_table
from tabreg.session import new_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a letter, with ``lang`` as found; others go.

    A text in a language that no labelled document has is kept under the nearest one.
    """
    model = language.LanguageModel(language.learn_profiles(docs))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_repeated_chunks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without multi-line chunks that an earlier one has; those with nothing left go."""
    kept = line_dedup.remove_repeated_chunks(docs).where("trim(text) != ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Different texts may share an id or have none: of those the lowest hash of id and text decides, and a null id comes last.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed, id_col="_key").select(F.col("doc_id").alias("_key"), "component_id").distinct()
    ids = keyed.select("_key", "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key")
    first = groups.join(ids, "_key").groupBy("component_id").agg(F.min(order).alias("first")).select("first._key")
    return keyed.dropDuplicates(["_key"]).join(first, "_key").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights, in random order."""
    return mixing.mix_sources(docs).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2,048 tokens."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_chunks),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet to the shared folder and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
