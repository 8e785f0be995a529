"""Mix the sources of a corpus to target weights by choosing copies per document.

Every source gets a target size, and every document an expected number of
copies, target divided by source size. The whole part of that number is fixed;
the fraction is a probability that has to become 0 or 1. Pivotal rounding does
so for two documents at a time: it moves probability mass from one to the
other, each way with the chance that keeps both expectations, until one of the
two is settled. Mass is measured in words, so a pair's expected words stay the
same to the last bit, whatever the two documents' sizes. Documents are rounded
in small blocks; each block leaves one open document, the open ones form the
next level's blocks, and one document per source is left at the top, which goes
to the nearer side. A source thus misses its target by half of that one document
at most, however large the source is, and no task ever holds more than a block
of it. Blocks go from long to short documents, so that the last open one is
mostly short.

The chances come from hashes of the ids, so a rerun takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankwatch.llm.tables import cut, read, words

BLOCK_ROWS = 64

# Folds the next document x into the block: settles x or the open document
# acc.open. "a" is the mass, in words, that can move from x to the open one,
# "b" the mass that can move the other way.
_SETTLE = """
aggregate(
  slice(rows, 2, size(rows)),
  struct(rows[0] AS open, slice(rows, 1, 0) AS done),
  (acc, x) -> transform(
    transform(
      array(struct(
        least((1 - acc.open.p) * acc.open.size, x.p * x.size) AS a,
        least(acc.open.p * acc.open.size, (1 - x.p) * x.size) AS b,
        pmod(xxhash64({seed}, acc.open.id, x.id), 1000003) / 1000003D AS chance)),
      m -> struct(m.a, m.b, m.chance * (m.a + m.b) < m.b AS gains)),
    m -> CASE
      WHEN m.gains AND (1 - acc.open.p) * acc.open.size <= x.p * x.size THEN struct(
        struct(x.size AS size, x.id AS id, greatest(0D, x.p - m.a / x.size) AS p) AS open,
        concat(acc.done, array(struct(acc.open.size AS size, acc.open.id AS id, 1D AS p))) AS done)
      WHEN m.gains THEN struct(
        struct(acc.open.size AS size, acc.open.id AS id, least(1D, acc.open.p + m.a / acc.open.size) AS p) AS open,
        concat(acc.done, array(struct(x.size AS size, x.id AS id, 0D AS p))) AS done)
      WHEN acc.open.p * acc.open.size <= (1 - x.p) * x.size THEN struct(
        struct(x.size AS size, x.id AS id, least(1D, x.p + m.b / x.size) AS p) AS open,
        concat(acc.done, array(struct(acc.open.size AS size, acc.open.id AS id, 0D AS p))) AS done)
      ELSE struct(
        struct(acc.open.size AS size, acc.open.id AS id, greatest(0D, acc.open.p - m.b / acc.open.size) AS p) AS open,
        concat(acc.done, array(struct(x.size AS size, x.id AS id, 1D AS p))) AS done)
    END)[0])
"""


def source_targets(
    sources: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3
) -> DataFrame:
    """Share the size of all ``sources`` (source, source_size) by weight.

    ``weights`` repeat over the sources in code point order, null last. A target
    stops at ``max_copies`` times its source's size, and the excess is shared
    again by weight among the others until no target is above. The input has one
    row per source, so the two ordered sums below run over a small table.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    share = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1,
    )
    limit = F.col("source_size") * float(max_copies)
    rows = sources.withColumn("weight", share).withColumn("limit", limit)
    # The common level is target / weight of every source below its limit.
    # Sources reach their limits in order of limit / weight.
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    left = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / left
    rows = rows.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    common = F.first(fits, ignorenulls=True).over(
        fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.least(F.col("limit"), F.coalesce(common * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", "n", target.alias("target"))


def mix_sources(
    sized: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_copies: int = 3,
    seed: str = "mix",
) -> DataFrame:
    """Choose each document's number of copies.

    ``sized`` has ``id`` (unique), ``source`` and ``size``; other columns are
    ignored. Returns id, source, size, source_size, target and copies. An empty
    document takes part with the whole copies alone and adds no words; a null
    size counts as 0, and a null source is a source of its own. Documents with
    a repeated id are rounded one by one. An empty table gives an empty result.
    """
    sized = cut(sized.select("id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = cut(source_targets(totals, weights, max_copies))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = (
        sized.withColumn("_source", F.col("source"))
        .drop("source")
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .withColumn("rate", rate)
        .withColumn("whole", F.floor("rate"))
        .withColumn("p", F.col("rate") - F.col("whole"))
    )
    keys = ["source", "source_size", "target", "n", "whole"]
    still = (F.col("p") <= 0) | (F.col("size") == 0)
    settled = [rated.where(still).select("id", "size", *keys, F.lit(0.0).alias("p"))]
    open_rows = rated.where(~still).select("id", "size", *keys, "p")

    most = targets.agg(F.max("n")).first()[0] or 0
    level = 0
    while most > 0:
        blocks = F.ceil(F.col("n") / F.lit(float(BLOCK_ROWS) ** (level + 1)))
        last = most <= BLOCK_ROWS ** (level + 1)
        block = F.pmod(F.xxhash64(F.lit(f"{seed} {level}"), "id"), blocks)
        rounded = cut(
            open_rows.groupBy(*keys, block.alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("size", "id", "p")), asc=False).alias("rows"))
            .select(*keys, F.expr(_SETTLE.format(seed=f"'{seed} {level}'")).alias("r"))
        )
        settled.append(rounded.select(F.explode("r.done").alias("d"), *keys).select("d.id", "d.size", *keys, "d.p"))
        open_rows = rounded.select("r.open.id", "r.open.size", *keys, "r.open.p")
        if last:
            break
        level += 1
    settled.append(open_rows.withColumn("p", (F.col("p") >= 0.5).cast("double")))

    rows = settled[0]
    for more in settled[1:]:
        rows = rows.unionByName(more)
    return rows.select(
        "id", "source", "size", "source_size", "target", (F.col("whole") + F.col("p").cast("long")).alias("copies")
    )


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix of all sources at weights 5, 2, 1."""
    docs = read(spark, data_dir, "documents")
    sized = docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sized).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )
