"""The Parquet warehouse: raw, cleaned, mart and quarantine tables under one root.

Every table is a folder of Parquet files with a declared schema, read back
with that schema and in its declared column order (Spark moves partition
columns to the end of a file layout, so reads always re-select).

* Raw tables are append-only and partitioned by ``(day, load_id)``: the UTC
  day of the row (``last_updated`` for quotes, ``date`` for history points)
  and the id of the load that appended it.  A day filter prunes whole
  folders, and a load can be rewritten on its own, which makes a replayed
  stream batch idempotent.  Files are sorted by coin, so coin filters skip row groups.
* Cleaned tables hold one row per coin and day, partitioned by the day and
  range-clustered by ``coin_id`` inside it, so day and coin filters skip
  files and row groups.  Days are replaced by overwriting their partitions.
* Marts are small and overwritten in full.
* Quarantine tables collect rejected responses and elements, per load.

Days are overwritten in one write that gives up the old files only once it has
succeeded, so new rows may be computed from the table itself.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from ..functions.columns import as_date, timestamp_literal, utc_date
from .checkpoints import shared_checkpoint_dir
from ..schemas import (
    CLEANED_HISTORY,
    CLEANED_MARKET,
    MARKET_OVERVIEW,
    PORTFOLIO,
    PRICE_CHANGE,
    RAW_HISTORY,
    RAW_MARKET,
    names,
    versioned,
)

REJECTED_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("endpoint", StringType()),
        StructField("coin_id", StringType()),
        StructField("status", IntegerType()),
        StructField("reason", StringType()),
    ]
)

REJECTED_ELEMENTS = StructType(
    [
        StructField("response_id", LongType()),
        StructField("position", IntegerType()),
        StructField("id", StringType()),
        StructField("reason", StringType()),
    ]
)

BROKEN_LINES = StructType([StructField("file", StringType()), StructField("line", StringType())])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its folder, row schema, partition columns and sort key."""

    folder: str
    schema: StructType
    partitions: Sequence[StructField] = field(default_factory=tuple)
    sort_key: Sequence[str] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return names(self.schema)

    @property
    def partition_names(self) -> list[str]:
        return [f.name for f in self.partitions]

    @property
    def file_schema(self) -> StructType:
        """Row columns plus the partition columns that are not row columns."""
        extra = [f for f in self.partitions if f.name not in self.columns]
        return StructType([*self.schema.fields, *extra])


_DAY = StructField("day", DateType())
_LOAD = StructField("load_id", StringType())

RAW_MARKET_TABLE = TableSpec("raw/market_data", RAW_MARKET, (_DAY, _LOAD), ("id", "last_updated"))
RAW_HISTORY_TABLE = TableSpec("raw/price_history", RAW_HISTORY, (StructField("date", DateType()), _LOAD), ("coin_id",))
CLEANED_MARKET_TABLE = TableSpec(
    "cleaned/market_data", CLEANED_MARKET, (StructField("price_date", DateType()),), ("price_date", "coin_id")
)
CLEANED_HISTORY_TABLE = TableSpec(
    "cleaned/price_history", CLEANED_HISTORY, (StructField("date", DateType()),), ("date", "coin_id")
)
MARKET_VERSIONS = TableSpec("cleaned/market_versions", versioned(CLEANED_MARKET), (StructField("price_date", DateType()),), ("price_date", "coin_id"))
HISTORY_VERSIONS = TableSpec("cleaned/history_versions", versioned(CLEANED_HISTORY), (StructField("date", DateType()),), ("date", "coin_id"))
MART_TOP_COINS = TableSpec("mart/top_coins", CLEANED_MARKET)
MART_PORTFOLIO = TableSpec("mart/portfolio_5", PORTFOLIO)
MART_PRICE_CHANGE = TableSpec("mart/price_change_pct", PRICE_CHANGE, (), ("coin_id", "date"))
MART_MARKET_OVERVIEW = TableSpec("mart/market_overview", MARKET_OVERVIEW)
QUARANTINE_RESPONSES = TableSpec("quarantine/responses", REJECTED_RESPONSES, (_LOAD,))
QUARANTINE_LINES = TableSpec("quarantine/lines", BROKEN_LINES, (_LOAD,))
QUARANTINE_ELEMENTS = TableSpec("quarantine/elements", REJECTED_ELEMENTS, (_LOAD,))

MARTS = {
    "top_coins": MART_TOP_COINS,
    "portfolio_5": MART_PORTFOLIO,
    "price_change_pct": MART_PRICE_CHANGE,
    "market_overview": MART_MARKET_OVERVIEW,
}

ALL_TABLES = (
    RAW_MARKET_TABLE,
    RAW_HISTORY_TABLE,
    CLEANED_MARKET_TABLE,
    CLEANED_HISTORY_TABLE,
    *MARTS.values(),
    QUARANTINE_RESPONSES,
    QUARANTINE_ELEMENTS,
    QUARANTINE_LINES,
)


#: Tables whose loaded_at is the time of the insert where an insert leaves it out.
_STAMPED_TABLES = (RAW_MARKET_TABLE, RAW_HISTORY_TABLE, *MARTS.values())


def sql_name(table: TableSpec) -> str:
    """The table's name in SQL, such as ``mart.top_coins``."""
    return table.folder.replace("/", ".")


# ------------------------------------------------------------ shared folders


def shared_root(spark: SparkSession) -> str:
    """The shared folder for work files: the session's ``spark.checkpoint.dir``."""
    return shared_checkpoint_dir(spark)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A folder name under the shared root that no other run uses."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_load_id() -> str:
    return uuid.uuid4().hex[:16]


def _make_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself, such as the stage of a job that is done."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def written_rows(written: Observation) -> int:
    """The rows that a finished write has counted; a plan found empty counts nothing."""
    return written.get.get("rows") or 0


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# ------------------------------------------------------------------ warehouse


class Warehouse:
    """The lake's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> Warehouse:
        """A new, empty warehouse in the shared folder; :meth:`publish` makes it readable by SQL."""
        warehouse = cls(spark, new_folder(spark, name))
        warehouse.make_folders()
        return warehouse

    def path(self, table: TableSpec) -> str:
        return f"{self.root}/{table.folder}"

    # ------------------------------------------------------------- declare

    def create_layers(self) -> None:
        """Declare every table unless it already exists, also to SQL; see :meth:`publish`."""
        self.make_folders()
        self.publish()

    def make_folders(self) -> None:
        """Make the folder of every table that has none.

        A table's schema lives in its :class:`TableSpec`, and every read applies it, so an
        empty folder reads as an empty table with the declared columns.
        """
        for table in ALL_TABLES:
            _make_folder(self.spark, self.path(table))

    def catalog(self) -> DataFrame:
        """Every declared table: layer, name, columns, file layout and current row count.

        One row per table; each count is a distributed count over
        the table's files.
        """
        rows = []
        for table in ALL_TABLES:
            layer, name = table.folder.split("/", 1)
            count = self.read(table).count()
            rows.append((layer, name, table.columns, table.partition_names, list(table.sort_key), count))
        schema = (
            "layer string, table_name string, columns array<string>, partition_columns array<string>, "
            "sort_key array<string>, row_count bigint"
        )
        return self.spark.createDataFrame(rows, schema)

    def publish(self) -> None:
        """Make the tables readable by SQL as ``layer.table``, for instance ``mart.top_coins``.

        They become external tables of the session's catalog over this
        warehouse's folders.  Call it again after a load, so that the catalog
        sees new day folders.  A name that stood for another warehouse's table now
        stands for this one's; the other's files stay, since such tables are external.
        An insert into a raw or mart table that leaves out ``loaded_at`` gives its rows the
        time of the insert.
        """
        for table in ALL_TABLES:
            layer, _, name = table.folder.partition("/")
            columns = ", ".join(self._declared(f, table) for f in table.file_schema)
            layout = f"PARTITIONED BY ({', '.join(table.partition_names)})" if table.partitions else ""
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            if self._published_elsewhere(f"{layer}.{name}", table):
                self.spark.sql(f"DROP TABLE {layer}.{name}")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {layer}.{name} ({columns}) USING parquet {layout} LOCATION '{self.path(table)}'")
            if table.partitions:
                self.spark.sql(f"MSCK REPAIR TABLE {layer}.{name} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(f"{layer}.{name}")

    def _declared(self, column: StructField, table: TableSpec) -> str:
        default = " DEFAULT current_timestamp()" if column.name == "loaded_at" and table in _STAMPED_TABLES else ""
        return f"`{column.name}` {column.dataType.simpleString()}{default}"

    def _published_elsewhere(self, name: str, table: TableSpec) -> bool:
        """Whether the catalog has ``name`` as an external table over another folder."""
        if not self.spark.catalog.tableExists(name) or self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            return False
        location = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        return not location["data_type"].endswith(self.path(table))

    # ---------------------------------------------------------------- read

    def read(self, table: TableSpec) -> DataFrame:
        """The table's rows with its declared columns in declared order."""
        return self.read_with_partitions(table).select(*table.columns)

    def read_with_partitions(self, table: TableSpec) -> DataFrame:
        """The table's rows plus its partition columns (for pruning by day or load)."""
        frame = self.spark.read.schema(table.file_schema).parquet(self.path(table))
        return frame.select(*table.columns, *[c for c in table.partition_names if c not in table.columns])

    def read_days(self, table: TableSpec, start, end) -> DataFrame:
        """Rows of a day-partitioned table from ``start`` to ``end``; only those folders are read."""
        day = table.partition_names[0]
        frame = self.read_with_partitions(table)
        return frame.where(F.col(day).between(F.lit(as_date(start)), F.lit(as_date(end)))).select(*table.columns)

    def read_listed_days(self, table: TableSpec, days: Iterable) -> DataFrame:
        """Rows of a day-partitioned table on the given days; only those folders are read."""
        wanted = sorted({as_date(d) for d in days})
        return self.read_with_partitions(table).where(F.col(table.partition_names[0]).isin(wanted)).select(*table.columns)

    # --------------------------------------------------------------- write

    def _writer(self, rows: DataFrame, table: TableSpec, rebalance: bool = False, written: Observation | None = None):
        """A Parquet writer in the table's file layout; ``written`` counts its ``rows``.

        With ``rebalance`` the rows are first grouped by partition values with
        a rebalance hint: adaptive execution splits a day that is too large
        into several tasks and merges small ones, so each task writes a few
        files instead of one file per day it happens to hold.  Each file is
        sorted by the table's sort key.
        """
        ordered = rows.select(*[c.name for c in table.file_schema.fields])
        if rebalance and table.partition_names:
            ordered = ordered.hint("rebalance", *table.partition_names)
            ordered = ordered.sortWithinPartitions(*table.partition_names, *table.sort_key)
        if written is not None:
            ordered = ordered.observe(written, F.count(F.lit(1)).alias("rows"))
        writer = ordered.write.format("parquet")
        if table.partition_names:
            writer = writer.partitionBy(*table.partition_names)
        return writer

    def _clustered(self, rows: DataFrame, table: TableSpec) -> DataFrame:
        """Range-partition and sort by the table's sort key before a write."""
        if not table.sort_key:
            return rows
        return rows.repartitionByRange(*table.sort_key).sortWithinPartitions(*table.sort_key)

    def _raw_rows(self, rows: DataFrame, table: TableSpec, load_id: str) -> DataFrame:
        rows = rows.select(*table.columns)
        if table is RAW_MARKET_TABLE:
            rows = rows.withColumn("day", utc_date("last_updated"))
        return rows.withColumn("load_id", F.lit(load_id))

    def append_raw(self, table: TableSpec, rows: DataFrame, load_id: str | None = None, written: Observation | None = None) -> str:
        """Append rows to a raw table as one load; returns the load id."""
        load_id = load_id or new_load_id()
        self._writer(self._raw_rows(rows, table, load_id), table, rebalance=True, written=written).mode("append").parquet(self.path(table))
        return load_id

    def rewrite_raw_load(self, table: TableSpec, rows: DataFrame, load_id: str, written: Observation | None = None) -> None:
        """Write one load so that writing it again replaces it: a replay neither loses nor repeats rows."""
        writer = self._writer(self._raw_rows(rows, table, load_id), table, rebalance=True, written=written)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(table))

    def append_raw_market(self, rows: DataFrame, load_id: str | None = None) -> str:
        return self.append_raw(RAW_MARKET_TABLE, rows, load_id)

    def append_raw_history(self, rows: DataFrame, load_id: str | None = None) -> str:
        return self.append_raw(RAW_HISTORY_TABLE, rows, load_id)

    def insert_raw(self, table: TableSpec, rows: DataFrame, run_ts, load_id: str | None = None) -> str:
        """Append rows to a raw table; when the insert leaves ``loaded_at`` out, it is the run time."""
        if "loaded_at" not in rows.columns:
            rows = rows.withColumn("loaded_at", timestamp_literal(run_ts))
        return self.append_raw(table, rows, load_id)

    def replace_day(self, table: TableSpec, rows: DataFrame, day) -> None:
        """Replace one day partition of a cleaned table with ``rows`` (all of that day).

        The partition folder is overwritten on its own, so other days are never
        touched and an empty ``rows`` leaves the day empty.
        """
        day_col = table.partition_names[0]
        day = as_date(day)
        slice_rows = self._clustered(rows.where(F.col(day_col) == F.lit(day)), table)
        columns = [c for c in table.columns if c != day_col]
        slice_rows.select(*columns).write.mode("overwrite").parquet(f"{self.path(table)}/{day_col}={day.isoformat()}")

    def overwrite_days(self, table: TableSpec, rows: DataFrame, days: Iterable) -> None:
        """Replace the given day partitions of a cleaned table with ``rows``.

        One write with dynamic partition overwrite replaces exactly the days that
        have rows.  The old files stay until the whole write has succeeded, so
        ``rows`` may be computed from the table itself.  Days of ``days`` that had
        rows before and got none are then cleared.  Other days keep their contents.
        """
        day_col = table.partition_names[0]
        wanted = sorted({as_date(d) for d in days})
        if not wanted:
            return
        written = Observation()
        rows = rows.where(F.col(day_col).isin(wanted)).observe(written, F.collect_set(day_col).alias("days"))
        self._writer(self._clustered(rows, table), table).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path(table))
        left = set(wanted) - set(written.get.get("days") or [])
        if left:
            for (day,) in self.read_listed_days(table, left).select(day_col).distinct().collect():
                self.replace_day(table, _empty(self.spark, table.schema), day)

    def write_cleaned(self, table: TableSpec, rows: DataFrame) -> None:
        """Overwrite a whole cleaned table, partitioned by day and clustered by coin inside each day."""
        self._writer(self._clustered(rows, table), table).mode("overwrite").parquet(self.path(table))

    def overwrite_mart(self, table: TableSpec, rows: DataFrame) -> int:
        """Replace the whole contents of a mart; returns its number of rows."""
        written = Observation()
        rows = self._clustered(rows.select(*table.columns), table)
        self._writer(rows, table, written=written).mode("overwrite").parquet(self.path(table))
        return written_rows(written)

    def quarantine(self, responses: DataFrame | None, elements: DataFrame | None, load_id: str, lines: DataFrame | None = None) -> None:
        """Append rejected responses, elements and unreadable lines under a load id (rewritten if the load is replayed)."""
        for table, rows in ((QUARANTINE_RESPONSES, responses), (QUARANTINE_ELEMENTS, elements), (QUARANTINE_LINES, lines)):
            if rows is None:
                continue
            tagged = rows.select(*table.columns).withColumn("load_id", F.lit(load_id))
            self._writer(tagged, table).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
                self.path(table)
            )


def day_range(start, end) -> list[dt.date]:
    """Every date from start to end, both included; empty when end is before start."""
    first, last = as_date(start), as_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
