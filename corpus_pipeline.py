"""From raw documents to an encoded training mix, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what is left, with the columns of
``documents`` until the last stage; ``run`` stores every stage's result as Parquet
before the next one reads it, so a lost executor costs no more than one stage.

1. quality: drop documents that the quality classifier rejects.
2. near_duplicates: keep one document of each group of near-identical texts.
3. repeated_passages: cut passages that an earlier document holds.
4. source_mix: take documents, some of them repeatedly, to the sources' target weights.
5. encode: turn the texts into token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.mixing import mix_sources, word_count
from bankwatch.llm.near_duplicates import near_duplicate_groups
from bankwatch.llm.piece_encoding import default_model, encode_column
from bankwatch.llm.quality_model import GOOD_FROM, fit_quality, score_quality
from bankwatch.llm.repeated_passages import without_repeats
from bankwatch.llm.tables import cut, read


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number of each row's own that grows with ``doc_id``; null ids come last.

    Unique ids serve as they are. Otherwise the sorted rows are stored, so that every
    later read finds the same numbers.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    order = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.monotonically_increasing_id())
    return cut(docs.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()))


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier takes for good text."""
    model = fit_quality(docs, read(spark, data_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= GOOD_FROM).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    rows = numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("id"), "text"), width=5, percent=80)
    others = groups.where("id != component_id").select(F.col("id").alias("_row"))
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of earlier documents; characters cut in half go as well.

    Documents of which nothing is left are dropped.
    """
    rows = numbered(docs)
    left = without_repeats(rows.select(F.col("_row").alias("id"), "text"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    whole = F.when(F.col("n_removed") > 0, F.replace(text, F.lit("\ufffd"), F.lit(""))).otherwise(text)
    texts = left.select(F.col("id").alias("_row"), "n_removed", whole.alias("text"))
    rest = rows.drop("text", "n_chars").join(texts, "_row").where("text != '' OR n_removed = 0")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources at weights 5, 2, 1 takes it."""
    rows = numbered(docs)
    sized = rows.select(F.col("_row").alias("id"), "source", word_count(F.col("text")).alias("size"))
    taken = mix_sources(sized).where("copies > 0").select(F.col("id").alias("_row"), "copies")
    repeated = rows.join(taken, "_row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text."""
    encoded = encode_column(docs.select("doc_id", "source", "text"), default_model())
    ids = F.when(F.col("n_tokens") > 0, F.split("ids", ",")).otherwise(F.array()).cast("array<int>")
    return encoded.select("doc_id", "source", "n_tokens", ids.alias("ids"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the session's warehouse folder."""
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
