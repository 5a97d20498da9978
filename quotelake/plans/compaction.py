"""Merging the many small loads of the raw tables, so that a day is a few sorted files.

Every load adds a folder to each day that it has rows for, and every later read lists them all.
A merge first writes all rows of the days concerned to a stage of its own and compares
them with the table.  Then it notes in the warehouse that the stage now holds these rows,
and only after that overwrites the days.  A merge that was stopped at any point is completed by
the next one, which takes the rows of noted days from the stage.  Until then a
day may look incomplete, so run it again before reading.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .warehouse import RAW_HISTORY_TABLE, RAW_MARKET_TABLE, TableSpec, Warehouse, new_load_id, remove_folder, sql_name

#: Rows of one merged file, about 256 MiB of quotes.
ROWS_PER_FILE = 4_000_000
#: Days that are overwritten at the same time.
DAYS_AT_ONCE = 8
_NOTE = "merge_id string, stage string, finished boolean"


def _note_path(warehouse: Warehouse, table: TableSpec) -> str:
    return f"{warehouse.root}/merges/{table.folder}/note"


def _write_note(warehouse: Warehouse, table: TableSpec, merge_id: str, stage: str, finished: bool) -> None:
    """Replace the note on the table's latest merge.

    Should this be interrupted and no note be left, the table is complete: either no
    day has been overwritten yet, or all have.
    """
    row = warehouse.spark.createDataFrame([(merge_id, stage, finished)], _NOTE)
    row.coalesce(1).write.mode("overwrite").parquet(_note_path(warehouse, table))


def _unfinished(warehouse: Warehouse, table: TableSpec):
    """The note on a merge that was stopped, if there is one."""
    try:
        note = warehouse.spark.read.schema(_NOTE).parquet(_note_path(warehouse, table)).first()
    except AnalysisException:
        return None
    return None if note is None or note.finished else note


def stored_rows(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Every row of a raw table with its ``load_id``, also where an earlier merge was stopped half way."""
    rows = warehouse.read_with_partitions(table)
    note = _unfinished(warehouse, table)
    if note is None:
        return rows
    # The stage holds all rows of the loads that it merged; loads made since then are still in the table.
    day = table.partition_names[0]
    staged = warehouse.spark.read.parquet(note.stage).select(*rows.columns)
    merged = staged.select(day, "load_id").distinct()
    return rows.where(F.col("load_id") != note.merge_id).join(merged, [day, "load_id"], "left_anti").select(*rows.columns).unionByName(staged)


def fingerprints(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Per day the number of rows and a sum of their hashes, which differ if any row is lost, repeated or changed."""
    row_hash = F.xxhash64(*table.columns).cast("decimal(38,0)")
    return rows.groupBy(F.col(table.partition_names[0]).alias("day")).agg(F.count("*").alias("row_count"), F.sum(row_hash).alias("hash_sum"))


def _files(warehouse: Warehouse, table: TableSpec) -> dict:
    """Data files that hold rows of each day."""
    frame = warehouse.spark.read.schema(table.file_schema).parquet(warehouse.path(table))
    counts = frame.groupBy(F.col(table.partition_names[0]).alias("day")).agg(F.count_distinct("_metadata.file_path").alias("files"))
    return {r.day: r.files for r in counts.collect()}


def _overwrite_day(warehouse: Warehouse, table: TableSpec, stage: str, merge_id: str, day, files: int) -> None:
    column = table.partition_names[0]
    folder = f"{column}={'__HIVE_DEFAULT_PARTITION__' if day is None else day.isoformat()}"
    kept = StructType([f for f in table.file_schema if f.name != column])
    rows = warehouse.spark.read.schema(kept).parquet(f"{stage}/{folder}").withColumn("load_id", F.lit(merge_id))
    key = [c for c in table.sort_key if c != column]
    rows = rows.repartitionByRange(files, *key) if files > 1 else rows.coalesce(1)
    rows = rows.sortWithinPartitions(*key)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("load_id").parquet(f"{warehouse.path(table)}/{folder}")


def compact_table(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Merge the loads of one raw table day by day and report ``table_name, day, row_count, loads, files_before, files_after``.

    Days with a single file are left as they are.  No load may run meanwhile.  The stage is
    removed at the end; that of a stopped merge stays in the warehouse's ``merges`` folder.  A
    streamed load that has to be repeated must be repeated before the merge, which
    ends the separate life of its rows.
    """
    day = table.partition_names[0]
    before = _files(warehouse, table)
    rows = stored_rows(warehouse, table)
    if _unfinished(warehouse, table) is None:
        many = [d for d, files in before.items() if files > 1]
        rows = rows.where(F.col(day).isin([d for d in many if d is not None]) | (F.lit(None in many) & F.col(day).isNull()))
    merge_id = f"merged-{new_load_id()}"
    stage = f"{warehouse.root}/merges/{table.folder}/{merge_id}"
    rows.hint("rebalance", day).write.partitionBy(day).parquet(stage)
    staged = warehouse.spark.read.schema(rows.schema).parquet(stage)
    wanted, held = ({r.day: (r.row_count, r.hash_sum) for r in fingerprints(f, table).collect()} for f in (rows, staged))
    if wanted != held:
        raise RuntimeError(f"the merged rows of {table.folder} differ from the stored ones; nothing was replaced")
    if held:
        _write_note(warehouse, table, merge_id, stage, finished=False)
        overwrite = lambda d: _overwrite_day(warehouse, table, stage, merge_id, d, max(1, min(before.get(d, 1), math.ceil(held[d][0] / ROWS_PER_FILE))))
        with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
            list(pool.map(overwrite, held))
        _write_note(warehouse, table, merge_id, stage, finished=True)
    remove_folder(warehouse.spark, stage)
    after = _files(warehouse, table)
    files = warehouse.spark.createDataFrame([(d, max(before.get(d, n), n), n) for d, n in after.items()], "day date, files_before long, files_after long")
    counts = warehouse.read_with_partitions(table).groupBy(F.col(day).alias("day")).agg(F.count("*").alias("row_count"), F.count_distinct("loaded_at").alias("loads"))
    joined = counts.join(F.broadcast(files.withColumnRenamed("day", "_day")), F.col("day").eqNullSafe(F.col("_day")))
    return joined.select(F.lit(sql_name(table)).alias("table_name"), "day", "row_count", "loads", "files_before", "files_after")


def compact_raw_layer(warehouse: Warehouse) -> DataFrame:
    """Merge the loads of both raw tables; see :func:`compact_table`."""
    return reduce(DataFrame.unionByName, [compact_table(warehouse, t) for t in (RAW_MARKET_TABLE, RAW_HISTORY_TABLE)])
