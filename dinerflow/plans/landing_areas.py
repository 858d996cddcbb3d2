"""Clean reviews from landing areas whose date folders differ in types and columns.

Different writers land reviews in areas of their own, as ``<area>/date=YYYY-MM-DD``
folders.  The schema of every folder is read from the footers of its files, by tasks
that share the list of files.  Folders with the same schema are then one scan, checked
and cast by its own types, and all scans together give one clean table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from dinerflow.operators.reviews import REVIEW_CONTRACT, SOURCE_COLUMNS, clean_reviews, contract_report, missing_columns, validate
from dinerflow.session import hadoop_fs
from dinerflow.sinks.files import overwrite_partitions, overwrite_snapshot, read_written
from dinerflow.sinks.named_text import file_system

log = logging.getLogger(__name__)

#: Footers read by one task.
FOOTERS = 50
FOLDER_REPORT = "area string, date date, status string, cast_columns array<string>, missing_column string, error string"


def _read_schemas(whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Read the column names and types of Parquet files, as text, or why they can't be
    read.  ``whole`` reads their data too, to find damage behind a good footer."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas, errors = [], []
            for path in batch.column("file").to_pylist():
                try:
                    store, name = file_system(path)
                    with store.open_input_file(name) as file, pq.ParquetFile(file) as opened:
                        schemas.append("\n".join(f"{f.name}: {f.type}" for f in opened.schema_arrow))
                        for _ in opened.iter_batches() if whole else ():
                            pass
                    errors.append(None)
                except Exception as error:  # a damaged file fails its own folder only
                    schemas = schemas[: len(errors)] + [None]
                    errors.append(f"unreadable: {type(error).__name__}")
            yield pa.record_batch([*batch.columns, pa.array(schemas, pa.string()), pa.array(errors, pa.string())], names=[*batch.schema.names, "schema", "error"])

    return read


def landed_folders(spark: SparkSession, areas: list[str], whole: bool = False) -> list[Row]:
    """Every date folder of the areas: ``area, folder, date, version, schema, error``.

    ``version`` is when its newest file was written.  A folder whose files have several
    schemas has them all in ``schema``.  There is one row per folder, fewer than the
    files that Spark itself lists before a scan."""
    files = []
    for area in areas:
        store, _ = hadoop_fs(spark, area)
        for status in store.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{area.rstrip('/')}/date=*/*.parquet")) or []:
            path = status.getPath()
            files.append((area, path.getParent().toString(), path.getParent().getName().split("=", 1)[1], status.getModificationTime(), path.toString()))
    columns = "area string, folder string, date string, version long, file string"
    listed = spark.createDataFrame(files, columns).repartition(1 + len(files) // FOOTERS)
    footers = listed.mapInArrow(_read_schemas(whole), columns + ", schema string, error string")
    schemas = F.array_join(F.sort_array(F.collect_set("schema")), "\n\n")
    return footers.groupBy("area", "folder", "date").agg(F.max("version").alias("version"), schemas.alias("schema"), F.max("error").alias("error")).collect()


def transform_areas(spark: SparkSession, areas: list[str], out_dir: str, report: str) -> DataFrame | None:
    """Clean all date folders of the ``areas`` (see :func:`transform_folders`)."""
    try:
        return transform_folders(spark, landed_folders(spark, areas), out_dir, report)
    except Exception:
        log.exception("a landed folder may be damaged; reading all of them to find out")
        return transform_folders(spark, landed_folders(spark, areas, whole=True), out_dir, report)


def transform_folders(spark: SparkSession, folders: list[Row], out_dir: str, report: str) -> DataFrame | None:
    """Check, cast and clean the reviews of date folders and overwrite the clean partition
    of every date they hold; returns the clean table, or null if no folder is fit.

    Folders of one date share its partition.  One that can't be read or lacks a
    required column gives no rows and stops no other.  Columns beyond the required ones
    are kept, and are null for folders without them.  The table ``report`` tells for
    every folder its status, the columns cast and the first missing column."""
    groups: dict[tuple[str, str], list] = {}
    outcome, frames, dates = [], [], set()
    for folder in folders:
        if folder.error:
            outcome.append((folder.area, folder.date, "failed", [], None, folder.error))
        else:
            groups.setdefault((folder.area, folder.schema), []).append(folder)
    for (area, schema), members in sorted(groups.items()):
        reader = spark.read.option("basePath", area).option("mergeSchema", "\n\n" in schema)
        landed = reader.parquet(*[m.folder for m in members])
        missing = (missing_columns(landed.columns) or [None])[0]
        cast = [c["column_name"] for c in contract_report(landed) if c["action"] == "cast"]
        outcome += [(m.area, m.date, "failed" if missing else "written", [] if missing else cast, missing, None) for m in members]
        if not missing:
            frames.append(validate(landed))
            dates |= {m.date for m in members}
    rows = spark.createDataFrame(outcome, FOLDER_REPORT.replace("date date", "date string"))
    overwrite_snapshot(rows.withColumn("date", F.col("date").cast("date")), report)
    failed = [o[:2] for o in outcome if o[2] == "failed"]
    if failed:
        log.error("%d landed folders failed, such as %s; see %s", len(failed), failed[0], report)
    if not frames:
        return None
    clean = clean_reviews(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames))
    own = [c for c in clean.columns if c not in [*SOURCE_COLUMNS, "score_normalized", "date", "landed_at"]]
    last = [c for c in ("score_normalized", "date", "landed_at") if c in clean.columns]
    clean = clean.select(*[c for c in SOURCE_COLUMNS if c in clean.columns], *own, *last)
    written = Observation("written_dates")
    overwrite_partitions(clean.observe(written, F.collect_set("date").alias("dates")), out_dir, "date")
    emptied = sorted(dates - {str(d) for d in written.get["dates"]})
    if emptied:
        overwrite_partitions(clean.limit(0), out_dir, "date", emptied=emptied)
    return read_written(spark, out_dir, clean).select(*clean.columns)
