"""Exact nearest neighbours of many query vectors by a block matrix join.

Vectors are packed into blocks, and every block of queries meets every block of
candidates in one tile. A tile first multiplies the vectors rounded to 8-bit
integers. How far such a product can be from the true one follows from the length
of what rounding left over, so most pairs are ruled out without a look at the
original numbers. Only pairs that could still be among a query's nearest are computed
again in double precision, and go through a heap per query. Nothing is approximate:
the result is the one of comparing all pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankwatch.llm.tables import read

BLOCK_ROWS = 2048
#: Candidates multiplied at once; the heaps filled by one strip prune the next.
STRIP_ROWS = 512
#: Candidate blocks that one task takes in a row for a block of queries.
BLOCKS_IN_A_ROW = 32


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and has finite components only."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(value.isNotNull() & finite & F.exists(value, lambda x: x != 0))


class Rounded:
    """Vectors as 8-bit integers with a scale each, and the length of the rest."""

    def __init__(self, x: np.ndarray) -> None:
        self.scale = np.abs(x).max(axis=1) / 127
        # Whole numbers below 2**24 are exact in single precision, and multiply fast.
        self.codes = np.rint(x / self.scale[:, None]).astype(np.int8).astype(np.float32)
        near = self.codes * self.scale[:, None]
        self.length = self._length(near)
        self.rest = self._length(x - near) * (1 + 1e-9)
        self.full = self._length(x)

    def _length(self, x: np.ndarray) -> np.ndarray:
        """Lengths of vectors whose squares may be too large or too small for a double."""
        unit = 127 * self.scale
        return np.sqrt(((x / unit[:, None]) ** 2).sum(1)) * unit


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of pairs of rows; those beyond the range of a double are infinite."""
    found = (a * b).sum(1)
    at = np.flatnonzero(~np.isfinite(found))
    if len(at):
        a, b = a[at], b[at]
        x, y = np.abs(a).max(axis=1), np.abs(b).max(axis=1)
        found[at] = ((a / x[:, None]) * (b / y[:, None])).sum(1) * x * y
    return found


def merge_tile(
    heaps: list[list[tuple[float, int]]],
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int,
) -> None:
    """Take one tile's candidates into the queries' heaps of the ``k`` nearest.

    A heap holds (inner product, negative id), the worst one first.
    """
    np.seterr(over="ignore", invalid="ignore")
    left = Rounded(queries)
    floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
    for at in range(0, len(ids), STRIP_ROWS):
        some, some_ids = candidates[at : at + STRIP_ROWS], ids[at : at + STRIP_ROWS]
        right = Rounded(some)
        near = (left.codes @ right.codes.T) * left.scale[:, None] * right.scale
        error = left.full[:, None] * right.rest + left.rest[:, None] * right.length
        own = query_ids[:, None] == some_ids
        # Very large vectors can have no bound: they are not a number, and stay in.
        least = np.where(own | np.isnan(near - error), -np.inf, near - error)
        bar = floor
        if len(some) > k:
            bar = np.maximum(floor, np.partition(least, -k, axis=1)[:, -k])
        rows, cols = np.nonzero(~(near + error < (bar - 1e-9 * np.abs(bar))[:, None]) & ~own)
        products = inner_products(queries[rows], some[cols])
        for row, score, other in zip(rows.tolist(), products.tolist(), (-some_ids[cols]).tolist(), strict=True):
            heap = heaps[row]
            if len(heap) < k:
                heapq.heappush(heap, (score, other))
            elif (score, other) > heap[0]:
                heapq.heapreplace(heap, (score, other))
        floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])


def nearest(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    Returns query_id, rank (from 1), ``key`` and score; ties go to the smaller key,
    and a query is not its own neighbour. Null, zero and non-finite vectors take no
    part, and with fewer candidates than ``k`` all are returned. All vectors have
    one length. The work is one tile per pair of blocks, spread over all tasks.
    """
    good = usable(vectors, vector).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    n, asked = good.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-asked // BLOCK_ROWS) or 1

    def packed(rows: DataFrame, count: int, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(count)).alias(name)
        return rows.groupBy(block).agg(F.collect_list("id").alias(f"{name}_ids"), F.flatten(F.collect_list("v")).alias(f"{name}_v"))

    queries = packed(good.where("asks"), query_blocks, "q").withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    tiles = queries.join(packed(good, blocks, "c"), "c").withColumn("run", F.floor(F.col("c") / BLOCKS_IN_A_ROW))
    tasks = min(query_blocks * -(-blocks // BLOCKS_IN_A_ROW), 10_000)
    tiles = tiles.repartition(max(2, tasks), "q", "run").sortWithinPartitions("q", "c")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, query_ids, heaps = None, np.zeros(0, np.int64), []

        def flush() -> pa.RecordBatch:
            rows = [(int(q), -other, score) for q, h in zip(query_ids, heaps, strict=True) for score, other in h]
            kinds = (pa.int64(), pa.int64(), pa.float64())
            return pa.RecordBatch.from_arrays([pa.array([r[j] for r in rows], t) for j, t in enumerate(kinds)], names=["query_id", "id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                array = lambda name: batch.column(name)[i].values.to_numpy(zero_copy_only=False)
                if (now := batch.column("q")[i].as_py()) != block:
                    yield flush()
                    block, query_ids = now, array("q_ids")
                    queries, heaps = array("q_v").reshape(len(query_ids), -1), [[] for _ in query_ids]
                ids = array("c_ids")
                merge_tile(heaps, query_ids, queries, ids, array("c_v").reshape(len(ids), -1), k)
        yield flush()

    found = tiles.select("q", "q_ids", "q_v", "c_ids", "c_v").mapInArrow(run, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth stored vector among all of them."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, F.col("vec_id") % 20 == 0, k=20)
