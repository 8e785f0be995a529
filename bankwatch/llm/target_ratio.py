"""Keep documents whose word statistics look like a trusted target corpus.

Every document is a bag of hashed single words and word pairs. Two multinomials
over the hash buckets are counted, one from trusted documents and one from the
whole corpus, and a document's score is its log-likelihood ratio between them
per counted item, so long and short texts compare. A document is kept at or
above a fixed score: no sampling, so a rerun keeps the same documents. Texts that
fail plain length and repetition rules are dropped whatever their score.

All of it is DataFrame expressions. The bucket scores are one array of
``BUCKETS`` numbers, whatever the size of the corpus, and go into the plan as
a constant.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.tables import GAPS, read, words

BUCKETS = 8192
MIN_SCORE = -0.07
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"


def hashed_items(tokens: Column) -> Column:
    """Hash buckets of a text's words and of its pairs of adjacent words."""
    pairs = F.zip_with(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda a, b: F.pmod(F.hash(a, b), F.lit(BUCKETS)),
    )
    return F.concat(F.transform(tokens, lambda a: F.pmod(F.hash(a), F.lit(BUCKETS))), pairs)


#: Bytes of one of Spark's bit maps, which covers 32,768 ids.
MAP_BYTES = 4_096
#: Bit maps of trusted ids are sent to all executors up to this size.
BROADCAST_BYTES = 64 << 20


def mark_trusted(items: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add ``target``: 1 where ``doc_id`` is among the trusted ones, else null.

    Ids that lie close together take one bit each. As long as their bit maps
    are small, they go to the texts. Widely scattered or very many ids
    meet the texts' items in a shuffle instead.
    """
    block, place = (F.call_function(f, F.col("doc_id")) for f in ("bitmap_bucket_number", "bitmap_bit_position"))
    if trusted.select(block).distinct().count() * MAP_BYTES > BROADCAST_BYTES:
        return items.join(trusted.select("doc_id").distinct().withColumn("target", F.lit(1)), "doc_id", "left")
    maps = trusted.where("doc_id IS NOT NULL").groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(place).alias("_map"))
    byte = F.conv(F.hex(F.substring("_map", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, F.pmod(place, F.lit(8)).cast("int")).bitwiseAND(1)
    marked = items.withColumn("_block", block).join(F.broadcast(maps), "_block", "left")
    return marked.withColumn("target", F.when(bit == 1, F.lit(1))).drop("_block", "_map")


def bucket_scores(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket the log ratio of its share in trusted documents to its share in all.

    ``docs`` has a ``doc_id`` and a ``text``, ``trusted`` the ids of the trusted ones.
    Every text is counted. Each bucket gets one count more in either corpus, so that an
    unseen one has a score as well.
    """
    items = docs.select("doc_id", hashed_items(words(F.col("text"))).cast("array<smallint>").alias("items"))
    counted = (
        mark_trusted(items, trusted)
        .select("target", F.explode("items").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("target").alias("target"), F.count("*").alias("raw"))
    )
    shares = {r.bucket: (r.target, r.raw) for r in counted.collect()}
    counts = [shares.get(b, (0, 0)) for b in range(BUCKETS)]
    n_target, n_raw = (sum(c[i] + 1 for c in counts) for i in (0, 1))
    return [math.log((t + 1) / n_target) - math.log((r + 1) / n_raw) for t, r in counts]


def with_repeated_words(df: DataFrame, tokens: str, to: str) -> DataFrame:
    """Add the number of words inside a window of three words that the text holds twice or more.

    Sorted by hash, equal windows are neighbours. Their starts, sorted again, give
    the words covered: three for each start, less what the next start covers.
    Each step is a column of its own, so that it is computed once per text.
    """
    n = F.greatest(F.size(tokens) - 2, F.lit(0))
    pairs = F.zip_with(F.slice(tokens, 1, n), F.slice(tokens, 2, n), lambda a, b: F.xxhash64(a, b))
    hashes = F.zip_with(pairs, F.slice(tokens, 3, n), lambda ab, c: F.xxhash64(ab, c))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda w, k: F.coalesce(w.h == F.get("_placed", k).h, F.lit(False))
    copies = F.filter("_placed", lambda w, k: same(w, k - 1) | same(w, k + 1))
    starts = F.sort_array(F.transform(copies, lambda w: w.i))
    covered = F.zip_with(
        F.col("_starts"),
        F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1))),
        lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))),
    )
    none = F.size(F.array_distinct("_windows")) == F.size("_windows")
    return (
        df.withColumn("_windows", hashes)
        .withColumn("_placed", F.when(~none, placed).otherwise(F.slice(placed, 1, 0)))
        .withColumn("_starts", starts)
        .withColumn(to, F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long"))
        .drop("_windows", "_placed", "_starts")
    )


def rate_texts(docs: DataFrame, scores: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """Add word statistics, ``score`` and the two verdicts to documents with a ``text``.

    A null or empty text has no words, a score of 0 and fails the length rule.
    Repeated rows get equal results; other columns stay as they are, save those
    named like a result, which are replaced.
    """
    weights = F.split(F.lit(",".join(f"{s:.4f}" for s in scores)), ",").cast("array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, GAPS, "")) > 0)
    rated = (
        docs.withColumn("_words", words(F.col("text")))
        .withColumn("_lines", lines)
        .withColumn("_items", hashed_items(F.col("_words")))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace(text, GAPS, "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    )
    total = F.aggregate("_items", F.lit(0.0), lambda a, b: a + F.get(weights, b))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        with_repeated_words(rated, "_words", "n_repeat_words")
        .withColumn("score", total / F.greatest(F.size("_items"), F.lit(1)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
        .drop("_words", "_lines", "_items")
    )


def select_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every document; all documents labelled good are the trusted target."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scores = bucket_scores(docs, read(spark, data_dir, "labels").where("quality = 1"))
    return rate_texts(docs, scores).drop("text")
