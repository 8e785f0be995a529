"""Stored output tables: Parquet folders, published edition by edition.

Data is only ever written to new folders. A table's current edition is named by a
small file that lists the folders it consists of, so one step switches all readers to a new
edition: results that still read an earlier one stay valid, and a write that stops
half-way changes nothing. A table can be replaced whole, or by partition: an edition
then shares the folders of untouched partitions with the one before.

Editions are kept until :meth:`TableStore.expire` is called. The current one is
also registered in the session catalog under the table's name.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
import zlib
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The partition column of tables that are published by partition.
PART = "_part"
#: Marks catalog tables that a store may replace.
MARK = "Stored by bankwatch"
#: Folders and edition files that this process wrote: the only ones it deletes.
_WRITTEN: set[str] = set()


@dataclass(frozen=True)
class Edition:
    """What a table consists of at one point in time."""

    number: int
    dated: str  #: ISO date
    schema: str  #: as JSON, without the partition column
    parts: dict[str, str]  #: folder of each partition, or of the whole table under ""
    rule: str = ""  #: how rows are assigned to partitions ("" for a whole table)
    progress: dict[str, dict] = field(default_factory=dict)  #: per stream its progress folder and last applied batch


class TableStore:
    """Output location for the stored tables of the reporting jobs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def default(cls, spark: SparkSession) -> "TableStore":
        """Store under the session's warehouse folder."""
        return cls(spark, spark.conf.get("spark.sql.warehouse.dir"))

    @classmethod
    def for_feed(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """Store under the warehouse folder for tables that accumulate the feeds of ``data_dir``.

        Each feed folder has tables of its own, so deliveries of different sources never mix.
        """
        key = f"{data_dir.rstrip('/').rsplit('/', 1)[-1]}-{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
        return cls(spark, f"{cls.default(spark).root}/feeds/{key}")

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def new_path(self, kind: str, name: str) -> str:
        """A folder that no earlier export uses."""
        return f"{self.root}/{kind}/{name}/{uuid.uuid4().hex}"

    def checkpoint_dir(self) -> str:
        """Shared checkpoint folder: the session's, else one under this store."""
        configured = self.spark.sparkContext.getCheckpointDir()
        if configured:
            return configured
        path = self.spark.conf.get("spark.checkpoint.dir", None) or f"{self.root}/_checkpoints"
        self.spark.sparkContext.setCheckpointDir(path)
        return path

    # Editions

    def editions(self, name: str) -> list[Edition]:
        """All editions that are still there, oldest first."""
        folder = self._path(f"{self.table_path(name)}/_editions")
        files = folder.getFileSystem(self._hadoop())
        found = []
        for status in files.listStatus(folder) if files.exists(folder) else []:
            if status.getPath().getName().endswith(".json"):
                stream = files.open(status.getPath())
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                stream.close()
                try:
                    found.append(Edition(**json.loads(text)))
                except ValueError:
                    continue  # its writer stopped half-way
        return sorted(found, key=lambda e: e.number)

    def current(self, name: str) -> Edition | None:
        found = self.editions(name)
        return found[-1] if found else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def publish(
        self, name: str, schema: StructType, parts: dict[str, str], rule: str = "", progress: dict | None = None,
        dated: dt.date | None = None, before: Edition | None = None,
    ) -> Edition:
        """Make ``parts`` the table's current edition.

        ``before`` is the edition that the new one was made from: if another
        writer has published since, this one fails and changes nothing.
        """
        dated = dated or dt.datetime.now(dt.timezone.utc).date()
        edition = Edition((before.number if before else 0) + 1, dated.isoformat(), schema.json(), parts, rule, progress or {})
        path = f"{self.table_path(name)}/_editions/{edition.number:010d}.json"
        file = self._path(path)
        # Fails if the file exists: only one writer can publish a number.
        stream = file.getFileSystem(self._hadoop()).create(file, False)
        stream.write(bytearray(json.dumps(asdict(edition)).encode()))
        stream.close()
        _WRITTEN.add(path)
        self._register(name, edition, before)
        return edition

    def write(self, df: DataFrame, name: str, by_part: bool = False) -> dict[str, str]:
        """Write rows to a new folder of the table without publishing it; returns its parts."""
        path = f"{self.table_path(name)}/write={uuid.uuid4().hex}"
        _WRITTEN.add(path)
        if not by_part:
            df.write.parquet(path)
            return {"": path}
        # Rebalance lets adaptive execution size the write tasks per partition
        # value: few files for small partitions, split tasks for large ones.
        df.hint("rebalance", PART).write.partitionBy(PART).parquet(path)
        folder = self._path(path)
        names = [s.getPath().getName() for s in folder.getFileSystem(self._hadoop()).listStatus(folder)]
        return {n.split("=", 1)[1]: f"{path}/{n}" for n in names if n.startswith(f"{PART}=")}

    def save(self, df: DataFrame, name: str, csv: bool = False, dated: dt.date | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows."""
        parts = self.write(df, name)
        edition = self.publish(name, df.schema, parts, dated=dated, before=self.current(name))
        stored = self.read(name, edition)
        if csv:
            write_csv(stored, self.new_path("csv", name))
        return stored

    def load(self, name: str) -> DataFrame:
        """The current edition. The result stays on it when a later one is published."""
        edition = self.current(name)
        if edition is None:
            raise ValueError(f"no stored table {name} under {self.root}")
        return self.read(name, edition)

    def read(self, name: str, edition: Edition, parts: Collection[str] | None = None) -> DataFrame:
        """The rows of an edition, or of some of its partitions; partitioned tables have ``_part`` as last column."""
        schema = StructType.fromJson(json.loads(edition.schema))
        paths = [p for part, p in sorted(edition.parts.items()) if parts is None or part in parts]
        if not edition.rule:
            return self.spark.read.schema(schema).parquet(*paths)
        schema = StructType([*schema]).add(PART, "integer")
        if not paths:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).option("basePath", self.table_path(name)).parquet(*paths)
        return found.select(*[f"`{c}`" for c in schema.fieldNames()])

    def expire(self, name: str, keep_days: int) -> list[Edition]:
        """Delete the editions dated more than ``keep_days`` before the current one; returns those left.

        Folders that a kept edition shares stay. Only data that this process
        wrote is deleted: editions of earlier runs stay until an operator removes their folders.
        """
        found = self.editions(name)
        if not found:
            return []
        first = dt.date.fromisoformat(found[-1].dated) - dt.timedelta(days=keep_days)
        files = {e.number: f"{self.table_path(name)}/_editions/{e.number:010d}.json" for e in found}
        old = [e for e in found[:-1] if dt.date.fromisoformat(e.dated) < first and files[e.number] in _WRITTEN]
        left = [e for e in found if e not in old]
        used = {p for e in left for p in e.parts.values()}
        # An edition disappears from the list before its data does.
        for path in [files[e.number] for e in old] + sorted({p for e in old for p in e.parts.values()} - used):
            if path in _WRITTEN or path.rsplit("/", 1)[0] in _WRITTEN:
                target = self._path(path)
                target.getFileSystem(self._hadoop()).delete(target, True)
        return left

    # Catalog

    def _register(self, name: str, edition: Edition, before: Edition | None) -> None:
        """Let the catalog's table of this name read the edition."""
        sql, catalog = self.spark.sql, self.spark.catalog
        location = self.table_path(name) if edition.rule else edition.parts[""]
        same = before is not None and (before.schema, before.rule) == (edition.schema, edition.rule)
        known = {}
        if catalog.tableExists(name):
            table = sql(f"DESCRIBE TABLE EXTENDED `{name}`").collect()
            known = {r["col_name"]: r["data_type"] for r in table}
            if known.get("Comment") != MARK:
                raise ValueError(f"the catalog has a table {name} that no store wrote")
            was = known.get("Location", "").removeprefix("file:")
            if not (same and was.startswith(self.table_path(name).removeprefix("file:"))):
                sql(f"DROP TABLE `{name}`")
                known = {}
        if not known:
            fields = StructType.fromJson(json.loads(edition.schema))
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            split = f", {PART} int) USING parquet PARTITIONED BY ({PART})" if edition.rule else ") USING parquet"
            sql(f"CREATE TABLE `{name}` ({columns}{split} LOCATION '{location}' COMMENT '{MARK}'")
        if edition.rule:
            old = before.parts if known else {}
            gone = old.keys() - edition.parts.keys()
            added = edition.parts.keys() - old.keys()
            if added:
                clauses = " ".join(f"PARTITION ({PART}={p}) LOCATION '{edition.parts[p]}'" for p in sorted(added))
                sql(f"ALTER TABLE `{name}` ADD IF NOT EXISTS {clauses}")
            for p in edition.parts.keys() & old.keys():
                if edition.parts[p] != old[p]:
                    sql(f"ALTER TABLE `{name}` PARTITION ({PART}={p}) SET LOCATION '{edition.parts[p]}'")
            if gone:
                sql(f"ALTER TABLE `{name}` DROP IF EXISTS " + ", ".join(f"PARTITION ({PART}={p})" for p in sorted(gone)))
        elif known:
            sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
        catalog.refreshTable(name)

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _hadoop(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()


CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # A null is a bare \N, an empty text a pair of quotes.
    "nullValue": "\\N",
    "emptyValue": "",
    "quoteAll": True,
    "escape": '"',
}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{n}`")).alias(n) if t == "string" else F.col(f"`{n}`") for n, t in df.dtypes])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new CSV folder: header row, text as it is, line ends included.

    Only a text that begins with a backslash gets a second one, so none reads as null.
    """
    marked = _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headed CSV folder with a declared schema, binding columns by name."""
    options = CSV_OPTIONS | {"enforceSchema": False, "mode": "FAILFAST", "multiLine": True}
    found = spark.read.schema(schema).options(**options).csv(path)
    return _texts(found, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))
