"""Ingest CSV files as they arrive, loading each file atomically and exactly once."""

import logging
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.model import ARRIVED_FILES, CSV_ARCHIVE, EXPORT_COLUMNS, LANDED_FILES
from martwright.operators.joins import lookup
from martwright.sources.csv_files import count_per_file, list_files, read_exports
from martwright.sources.drops import DROP_DATE, FILE_NAME, restore_drops
from martwright.sources.folders import Folder
from martwright.sources.warehouse import Metric, Warehouse
from martwright.streaming.sink import Changes, start_idempotent_stream, ensure_tables

logger = logging.getLogger(__name__)

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SOURCE_FILE_COLUMNS = (f"{DROP_DATE} AS drop_date", f"{FILE_NAME} AS file_name")


def land_arriving_files(
    warehouse: Warehouse,
    folder: str,
    interval: str | None = None,
    files_per_trigger: int = 10_000,
) -> StreamingQuery:
    """Start a stream that appends the records of each valid file dropped under ``folder``.

    A file with any malformed record is rejected entirely; ``arrived_files`` records the status of
    every non-empty file. Files must appear atomically, for example via a move. Only file paths are
    streamed; the content is read by the batch reader, which can split a large file.
    """
    ensure_tables(warehouse, LANDED_FILES, ARRIVED_FILES)
    arrivals = (
        warehouse.spark.readStream.schema(_LISTING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(folder, format="binaryFile", recursiveFileLookup=True)
        .selectExpr("path", "_metadata.file_path AS source_file")
    )
    return start_idempotent_stream(
        arrivals, warehouse, LANDED_FILES, partial(_land_new_files, warehouse), interval
    )


def stream_extract_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Restore archived CSV files to a watched folder, ingest them and return all landed records.

    The folder and the checkpoint are stored in ``target``, so a rerun ingests only new files.
    """
    warehouse = Warehouse(spark, source).branch(target)
    watched_dir = Folder(spark, f"{warehouse.root}/watched").create()
    existing_df = list_files(spark, [watched_dir.path]).selectExpr(
        *_SOURCE_FILE_COLUMNS
    )
    missing_df = lookup(
        warehouse.read(CSV_ARCHIVE), existing_df, *existing_df.columns, how="left_anti"
    )
    delivery_id = uuid4().hex
    restore_drops(missing_df, f"{watched_dir.path}/.{delivery_id}")
    watched_dir.publish(f".{delivery_id}", delivery_id)
    land_arriving_files(warehouse, watched_dir.path).awaitTermination()
    return warehouse.read(LANDED_FILES)


def _land_new_files(warehouse: Warehouse, arrivals: DataFrame) -> Changes:
    """Ingest unprocessed files. All pieces of a split file are read as soon as one is listed."""
    new_files_df = arrivals.join(
        warehouse.read(ARRIVED_FILES), "source_file", "left_anti"
    )
    paths_df = new_files_df.selectExpr(
        "regexp_replace(path, '/piece=[^/]+/[^/]+$', '')"
    ).distinct()
    paths = [path for (path,) in paths_df.collect()]
    raw_df = read_exports(warehouse.spark, paths)
    staged_df = warehouse.write(f"stg_{LANDED_FILES}", raw_df).read()
    rejected_metric = Metric(ARRIVED_FILES, None, "rejected")
    validation_df = _summarize_file_validation(
        count_per_file(list_files(warehouse.spark, paths), staged_df)
    )
    status_snapshot = warehouse.write(
        ARRIVED_FILES, validation_df, {rejected_metric: "NOT is_landed"}
    )
    if status_snapshot.counts[rejected_metric]:
        logger.warning("some files are not landed: see the table %s", ARRIVED_FILES)
    valid_df = lookup(
        staged_df,
        status_snapshot.read().filter("is_landed"),
        "source_file",
        how="inner",
    )
    landed_snapshot = warehouse.write(
        LANDED_FILES,
        valid_df.selectExpr("drop_date", "file_name", *EXPORT_COLUMNS),
        {Metric(LANDED_FILES, None, "loaded"): "true"},
    )
    table_paths = {
        LANDED_FILES: [*warehouse.paths(LANDED_FILES), landed_snapshot.path],
        ARRIVED_FILES: [*warehouse.paths(ARRIVED_FILES), status_snapshot.path],
    }
    return table_paths, landed_snapshot.counts | status_snapshot.counts


def _summarize_file_validation(counts_df: DataFrame) -> DataFrame:
    """Return each physical file's status. Pieces of one file are accepted or rejected together."""
    is_landed = "sum(malformed_records) OVER (PARTITION BY drop_date, file_name) = 0 AS is_landed"
    return counts_df.selectExpr("*", *_SOURCE_FILE_COLUMNS).selectExpr("*", is_landed)
