"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where docs is what the stage before it
kept, and returns a DataFrame that is written as Parquet before the next stage
reads it. All but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.llm.encoding import tokenizer_file
from sparkstats.llm.mixing import TARGETS, labelled_languages, mixing_rates
from sparkstats.llm.near_duplicates import near_duplicate_components
from sparkstats.llm.packing import packed_documents
from sparkstats.llm.quality import quality_verdicts
from sparkstats.llm.tables import read_corpus, stored
from sparkstats.llm.toxicity import toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents not predicted toxic."""
    return toxicity_scores(docs, read_corpus(spark, folder, "labels")).where("predicted = 0").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules, without their boilerplate lines."""
    cleaned = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return quality_verdicts(docs).where("kept").select(*(cleaned.get(c, F.col(c)).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id, or one without an id if none has any; of a repeated row, one.

    Documents are told apart by id and text, so none is lost because its id is missing or borne by another text.
    """
    rows = docs.withColumn("_row", F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"))
    classes = near_duplicate_components(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    ids = rows.select("_row", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    chosen = classes.distinct().join(ids, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated by their mixing rate: the whole part always, one more time with the probability of the rest (by hashed id)."""
    rated = mixing_rates(docs, labelled_languages(docs, read_corpus(spark, folder, "labels")), TARGETS)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    times = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    return rated.withColumn("_time", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture as training sequences of 2048 tokens."""
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a corpus folder."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
