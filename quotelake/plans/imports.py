"""Moving an existing warehouse over from text exports of its raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from ..functions.columns import parse_timestamp_or_now
from .jobs import at_once, refresh_marts
from .repairs import rebuild_cleaned
from .warehouse import CLEANED_MARKET_TABLE, RAW_HISTORY_TABLE, RAW_MARKET_TABLE, TableSpec, Warehouse, written_rows

#: A row's place is its file's place times this, plus the row's own in the file.
ROWS_PER_FILE = 1 << 33


def read_export(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Rows of a raw table from comma-separated text with a header line, in the table's columns.

    Text may hold commas, doubled quotes and line breaks; empty quoted text stays empty.  Times are
    UTC.  ``src_pos`` is the row's place: files count in the order of their names, and each file is
    read by one task from its start, so export a large table to many files.
    """
    # Raw tables hold no nulls, so no text stands for one.
    lines = spark.read.options(header=True, multiLine=True, escape='"', quote='"', nullValue="\x00").csv(path)
    placed = lines.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.monotonically_increasing_id() % ROWS_PER_FILE)
    files = sorted(r[0] for r in placed.select("_file").distinct().collect())
    places = spark.createDataFrame(list(enumerate(files)), "_place long, _file string")

    def value(field):
        if isinstance(field.dataType, TimestampType):
            return parse_timestamp_or_now(field.name, F.lit(None).cast("timestamp"))
        return F.col(field.name) if isinstance(field.dataType, StringType) else F.col(field.name).try_cast(field.dataType)

    columns = [value(f).alias(f.name) for f in table.schema if f.name != "src_pos"]
    place = F.col("_place") * ROWS_PER_FILE + F.col("_row")
    return placed.join(F.broadcast(places), "_file").select(*columns, place.alias("src_pos"))


def import_exports(warehouse: Warehouse, quotes_path: str, points_path: str, as_of, run_ts) -> DataFrame:
    """Fill the raw tables of an empty warehouse from two exports, then rebuild cleaned tables and marts; returns the cleaned market.

    Fails before anything is rebuilt if a raw table doesn't hold as many rows as its export.
    """

    def load(table: TableSpec, path: str) -> None:
        exported = Observation()
        rows = read_export(warehouse.spark, path, table).observe(exported, F.count(F.lit(1)).alias("rows"))
        warehouse.rewrite_raw_load(table, rows, "import")
        stored = warehouse.read_with_partitions(table).where("load_id = 'import'").count()
        if stored != written_rows(exported):
            raise RuntimeError(f"{table.folder} holds {stored} rows of the import, but the export has {written_rows(exported)}")

    at_once(lambda: load(RAW_MARKET_TABLE, quotes_path), lambda: load(RAW_HISTORY_TABLE, points_path))
    rebuild_cleaned(warehouse)
    refresh_marts(warehouse, as_of, run_ts)
    return warehouse.read(CLEANED_MARKET_TABLE)
