"""Structured Streaming ingestion of the price feed, the loan book and filings.

Each stream reads a landing folder of Parquet files with a declared schema and
applies every micro-batch with ``foreachBatch`` as a keyed merge into a stored
table (see :mod:`bankwatch.operators.merge`). Each stream, source and table have one
progress folder. Its name and the last applied batch are noted with the table, in the
step that publishes the batch: a later run goes on with the files not read yet,
and a micro-batch that comes again after a stop is left out. Late records are simply merged
by their version column; nothing is dropped by a watermark, since the tables
keep the latest record per key rather than time windows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.operators import financials as fin
from bankwatch.operators.merge import PartitionRule, hash_bucket, merge_latest, month_of, replace_partitions
from bankwatch.schemas import LOAN_BOOK, QUARTERLY_STATEMENTS, SHARE_PRICES
from bankwatch.sources.store import PART, TableStore


def _source(spark: SparkSession, schema, source_dir: str, glob: str | None, max_files: int | None) -> DataFrame:
    # Every micro-batch is a keyed merge that rewrites the partitions it
    # touches, so by default a batch takes every file landed since the last
    # one: a backlog costs one merge, not one per file. ``max_files`` bounds a
    # batch when a backlog is larger than one merge should handle.
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # ``glob`` names a file or a folder of files in ``source_dir``. A filter of file names would
    # leave out all files of such a folder. Braces make it a pattern, as a stream takes
    # a single file only from a pattern.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{glob}}}" if glob else source_dir)


class Progress:
    """How far a source has been read into a table."""

    def __init__(self, store: TableStore, table: str, source_dir: str, glob: str | None, checkpoint: str | None) -> None:
        self.source = f"{source_dir.rstrip('/')}/{glob or ''}"
        edition = store.current(table)
        noted = (edition.progress if edition else {}).get(self.source, {})
        self.folder = checkpoint or noted.get("folder") or f"{store.root}/_streams/{table}/{uuid.uuid4().hex}"
        self.batch = noted["batch"] if noted.get("folder") == self.folder else -1

    def done(self, batch_id: int) -> bool:
        return batch_id <= self.batch

    def after(self, batch_id: int) -> dict:
        """What to note with the table once a batch is in it."""
        return {self.source: {"folder": self.folder, "batch": batch_id}}


def _run(stream: DataFrame, apply, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


PRICE_TABLE = "streamed_share_prices"


def price_feed_stream(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    checkpoint: str | None = None,
    glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Ingest the share-price feed into the latest-record price table.

    With ``available_now`` the stream processes what has landed and stops;
    otherwise it keeps running on a one-minute trigger and the query is left
    running. Returns the stored table.
    """
    store = store or TableStore.default(spark)
    progress = Progress(store, PRICE_TABLE, source_dir, glob, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not progress.done(batch_id):
            keys, noted = ["Bank", "Date"], progress.after(batch_id)
            merge_latest(store, PRICE_TABLE, batch, keys, "Received_At", month_of("Date"), noted)

    _run(_source(spark, SHARE_PRICES, source_dir, glob, max_files), apply, progress.folder, available_now)
    return store.load(PRICE_TABLE).select(*SHARE_PRICES.fieldNames())


BOOK_TABLE = "streamed_loan_book"
COUNTS_TABLE = "loan_npa_counts"


def _partition_counts(book_part: DataFrame) -> DataFrame:
    npa = F.col("Is_NPA")
    return book_part.groupBy(PART, "Bank").agg(
        F.count(F.lit(1)).alias("Loans"),
        F.count_if(npa == 1).alias("NPA_Count"),
        F.count(npa).alias("NPA_Known"),
        F.sum(npa).alias("NPA_Sum"),
    )


def npa_counts(counts: DataFrame) -> DataFrame:
    """Per-bank totals from the per-partition counts."""
    agg = counts.groupBy("Bank").agg(
        F.sum("Loans").cast("long").alias("Loans"),
        F.sum("NPA_Count").cast("long").alias("NPA_Count"),
        F.sum("NPA_Known").alias("_known"),
        F.sum("NPA_Sum").alias("_sum"),
    )
    rate = F.try_divide(F.col("_sum").cast("double"), F.col("_known").cast("double")) * F.lit(100.0)
    return agg.select("Bank", "Loans", "NPA_Count", rate.alias("NPA_Rate_Pct"))


def apply_loan_batch(store: TableStore, batch: DataFrame, progress: dict | None = None, buckets: int = 64) -> None:
    """Merge loan versions into the current book, then recount the partitions they touched.

    Counts are kept per (partition, bank) and rebuilt from the merged book
    partitions, so a replayed batch recounts the same rows and nothing is
    counted twice. Progress is noted with the counts, the last table written.
    """
    _, touched = merge_latest(store, BOOK_TABLE, batch, ["Loan_Id"], "Updated_At", hash_bucket("Loan_Id", buckets))
    book = store.current(BOOK_TABLE)
    if not store.exists(COUNTS_TABLE):
        touched = None
    counts = _partition_counts(store.read(BOOK_TABLE, book, touched)).withColumnRenamed(PART, "Book_Part")
    replace_partitions(counts, store, COUNTS_TABLE, touched, PartitionRule("Book_Part", "value"), progress)


def loan_status_stream(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    checkpoint: str | None = None,
    glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Apply loan record versions to the current book and keep per-bank NPA counts."""
    store = store or TableStore.default(spark)
    progress = Progress(store, COUNTS_TABLE, source_dir, glob, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not progress.done(batch_id):
            apply_loan_batch(store, batch, progress.after(batch_id))

    _run(_source(spark, LOAN_BOOK, source_dir, glob, max_files), apply, progress.folder, available_now)
    return npa_counts(store.load(COUNTS_TABLE))


STATEMENT_TABLE = "streamed_statements"
KPI_TABLE = "kpi_financials"


def apply_statement_batch(store: TableStore, batch: DataFrame, progress: dict | None = None, buckets: int = 64) -> None:
    """Merge filings, then rebuild the KPI rows of every bank in the touched partitions.

    Statements and KPIs are both partitioned by a hash bucket of Bank, so a
    bank's whole history sits in one partition: the KPIs of a touched
    partition are recomputed from its statements alone, which covers
    restatements and new quarters that shift later growth and trend values.
    A KPI table that was last replaced whole is rebuilt from all statements.
    """
    _, touched = merge_latest(store, STATEMENT_TABLE, batch, ["Bank", "Quarter"], "Filed_At", hash_bucket("Bank", buckets))
    statements, kpis = store.current(STATEMENT_TABLE), store.current(KPI_TABLE)
    if kpis is None or kpis.rule != statements.rule:
        touched = None
    filings = store.read(STATEMENT_TABLE, statements, touched).drop(PART)
    rows = fin.kpi_financials(fin.clean_financials(filings))
    replace_partitions(rows, store, KPI_TABLE, touched, PartitionRule.of(statements.rule), progress)


def incremental_kpi_refresh(
    spark: SparkSession,
    source_dir: str,
    store: TableStore | None = None,
    checkpoint: str | None = None,
    glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep the stored quarterly KPI table current as filings arrive; returns its rows."""
    store = store or TableStore.default(spark)
    progress = Progress(store, KPI_TABLE, source_dir, glob, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not progress.done(batch_id):
            apply_statement_batch(store, batch, progress.after(batch_id))

    _run(_source(spark, QUARTERLY_STATEMENTS, source_dir, glob, max_files), apply, progress.folder, available_now)
    return store.load(KPI_TABLE).select(*fin.KPI_FINANCIALS_COLUMNS)
