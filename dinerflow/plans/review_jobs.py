"""Review jobs over landed daily batches (``date=YYYY-MM-DD`` folders).

Landed batches were written by a writer that inferred types per batch, so
counts and scores may arrive as DOUBLE, and folders may differ in schema.  The
jobs here validate every date against the review contract, cast, clean and
write the clean table partitioned by date, keep what cleaning drops, merge
versions by review id and report on the landing area.

Jobs take ``(spark, base_dir)`` and read the ``review_landing`` table, whose
rows carry ``date`` as a column, exactly what a partition-discovering read of
a landing folder returns.  :func:`scan_landing` reads such a folder, grouping
date folders by their physical schema.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerflow.functions.epoch import date_to_epoch, epoch_to_date
from dinerflow.operators.merge import merge_into, read_keyed
from dinerflow.operators.reviews import (
    REVIEW_CONTRACT,
    SOURCE_COLUMNS,
    ContractError,
    cast_expr,
    clean_columns,
    clean_reviews,
    contract_report,
    missing_columns,
    quarantine_reason,
    validate,
    valid_score,
)
from dinerflow.session import hadoop_fs, job_dir, path_exists, read_table
from dinerflow.sinks.files import overwrite_partitions, read_written

log = logging.getLogger(__name__)

LANDING = "review_landing"
CLEAN_OUTPUT = SOURCE_COLUMNS + ["score_normalized", "date", "landed_at"]


@dataclass
class LandingGroup:
    """Date folders that share one physical schema."""

    schema: T.StructType
    dates: list = field(default_factory=list)
    frame: DataFrame | None = None
    error: str | None = None


def scan_landing(spark: SparkSession, root: str) -> list[LandingGroup]:
    """Read a landing folder of ``date=`` subfolders, one group per schema.

    Listing and footer reads are metadata operations; every group is then one
    scan with ``basePath`` so that ``date`` is discovered from the path.  A
    folder that cannot be read forms its own failed group."""
    fs, jroot = hadoop_fs(spark, root)
    statuses = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/date=*"))
    groups: dict[str, LandingGroup] = {}
    failed: list[LandingGroup] = []
    for st in statuses or []:
        if not st.isDirectory():
            continue
        folder = st.getPath().toString()
        day = st.getPath().getName().split("=", 1)[1]
        try:
            schema = spark.read.parquet(folder).schema
        except Exception as exc:  # an unreadable folder fails only its own date
            failed.append(LandingGroup(T.StructType([]), [day], None, f"unreadable: {type(exc).__name__}"))
            continue
        g = groups.setdefault(schema.json(), LandingGroup(schema))
        g.dates.append((day, folder))
    if not groups and not failed:
        log.warning("no date folders under %s; nothing to transform", root)
    out = []
    for g in groups.values():
        g.frame = spark.read.option("basePath", root).parquet(*[f for _, f in g.dates])
        g.dates = [d for d, _ in g.dates]
        out.append(g)
    return out + failed


def table_groups(landed: DataFrame) -> list[LandingGroup]:
    """A landed table with a ``date`` column as a single schema group."""
    dates = [r[0] for r in landed.select("date").distinct().collect()]
    return [LandingGroup(landed.drop("date").schema, dates, landed)]


def validated_groups(groups: list[LandingGroup]) -> tuple[DataFrame | None, list[tuple]]:
    """Validate and cast every group; returns the union of the valid groups
    and ``(date, error)`` for the dates of groups that failed."""
    frames, failures = [], []
    for g in groups:
        if g.frame is None:
            failures += [(d, g.error) for d in g.dates]
            continue
        try:
            frames.append(validate(g.frame))
        except ContractError as exc:
            failures += [(d, str(exc)) for d in g.dates]
    union = None
    for f in frames:
        union = f if union is None else union.unionByName(f, allowMissingColumns=True)
    return union, failures


def transform_groups(spark: SparkSession, groups: list[LandingGroup], out_dir: str) -> list[tuple]:
    """Validate, cast and clean every landed date and replace the matching
    clean date partitions; dates whose rows were all dropped are replaced by
    an empty partition.  A failing date is reported and does not stop the
    others.  Returns ``(date, error)`` per failed date."""
    union, failures = validated_groups(groups)
    if union is None:
        return failures
    cleaned = clean_reviews(union)
    known = [c for c in CLEAN_OUTPUT if c in cleaned.columns]
    clean = cleaned.select(*known, *(c for c in cleaned.columns if c not in known))
    dates = sorted({str(d) for g in groups if g.frame is not None for d in g.dates} - {str(d) for d, _ in failures})
    # The dates that still have rows are observed during the write (one value
    # per date reaches the driver), so the input is not scanned a second time.
    written = Observation("written_dates")
    try:
        overwrite_partitions(clean.observe(written, F.collect_set("date").alias("dates")), out_dir, "date")
        kept = {str(d) for d in written.get["dates"]}
    except Exception:
        log.exception("combined write failed; retrying date by date")
        kept = set()
        for d in dates:
            own = clean.where(F.col("date") == F.lit(d).cast("date"))
            try:
                if not own.isEmpty():
                    overwrite_partitions(own, out_dir, "date")
                    kept.add(d)
            except Exception as exc:
                failures.append((d, f"write failed: {type(exc).__name__}"))
    failed = {str(d) for d, _ in failures}
    emptied = [d for d in dates if d not in kept and d not in failed]
    if emptied:
        overwrite_partitions(clean.limit(0), out_dir, "date", emptied=emptied)
    return failures


def reviews_partition_transform(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, cast and clean every landed review date and overwrite the
    matching clean date partition."""
    out = out_dir or job_dir(spark, "reviews_partition_transform")
    landed = read_table(spark, base_dir, LANDING)
    failures = transform_groups(spark, table_groups(landed), out)
    for d, err in failures:
        log.error("date %s failed: %s", d, err)
    return read_written(spark, out, clean_reviews(validate(landed)).select(*CLEAN_OUTPUT)).select(*CLEAN_OUTPUT)


# DuckDB spelling of the contract cast and cleaning of landed rows.
_CLEAN_SQL = """
WITH cast_rows AS (
  SELECT Id, ProductId, UserId, ProfileName,
         TRY_CAST(trunc(HelpfulnessNumerator) AS INTEGER) AS HelpfulnessNumerator,
         TRY_CAST(trunc(HelpfulnessDenominator) AS INTEGER) AS HelpfulnessDenominator,
         TRY_CAST(trunc(Score) AS INTEGER) AS Score, Time, Summary, Text, date, landed_at
  FROM review_landing),
clean AS (
  SELECT Id, ProductId, UserId, coalesce(ProfileName, 'Unknown') AS ProfileName,
         coalesce(HelpfulnessNumerator, 0) AS HelpfulnessNumerator,
         coalesce(HelpfulnessDenominator, 0) AS HelpfulnessDenominator, Score, Time,
         coalesce(trim(Summary, ' '), 'No summary provided') AS Summary,
         coalesce(trim(Text, ' '), 'No text provided') AS Text,
         round((Score - 1) / 4, 3) AS score_normalized, date, landed_at
  FROM cast_rows WHERE Score BETWEEN 1 AND 5)
"""
REVIEWS_PARTITION_TRANSFORM_SQL = _CLEAN_SQL + "SELECT * FROM clean"


def partition_status(spark: SparkSession, landed: DataFrame, groups: list[LandingGroup], out_dir: str) -> DataFrame:
    failures = transform_groups(spark, groups, out_dir)
    failed = spark.createDataFrame([(str(d), e) for d, e in failures], "d string, error string").select(
        F.col("d").cast("date").alias("date"), "error"
    )
    rows_in = landed.groupBy("date").agg(F.count(F.lit(1)).alias("rows_in"))
    written = spark.read.schema("date date").parquet(out_dir) if path_exists(spark, out_dir) else spark.createDataFrame([], "date date")
    rows_out = written.groupBy("date").agg(F.count(F.lit(1)).alias("rows_out"))
    return (
        rows_in.join(rows_out, "date", "left")
        .join(F.broadcast(failed), "date", "left")
        .select(
            "date",
            F.when(F.col("error").isNull(), F.lit("written")).otherwise(F.lit("failed")).alias("status"),
            "rows_in",
            F.when(F.col("error").isNull(), F.coalesce(F.col("rows_out"), F.lit(0))).otherwise(0).cast("long").alias("rows_out"),
            "error",
        )
    )


def reviews_partition_status(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per landed date: written or failed, rows in and rows out."""
    out = out_dir or job_dir(spark, "reviews_partition_status")
    landed = read_table(spark, base_dir, LANDING)
    return partition_status(spark, landed, table_groups(landed), out)


def quarantined(landed: DataFrame) -> DataFrame:
    """Landed rows cleaning drops, unchanged, with ``reason``."""
    types = dict((f.name, f.dataType) for f in landed.schema.fields)
    score = cast_expr(F.col("Score"), types["Score"], T.IntegerType())
    return landed.withColumn("reason", quarantine_reason(score)).where(F.col("reason").isNotNull())


REVIEWS_QUARANTINE_SQL = """
SELECT *, CASE WHEN TRY_CAST(trunc(Score) AS INTEGER) IS NULL THEN 'score_missing' ELSE 'score_out_of_range' END AS reason
FROM review_landing
WHERE TRY_CAST(trunc(Score) AS INTEGER) IS NULL OR TRY_CAST(trunc(Score) AS INTEGER) NOT BETWEEN 1 AND 5
"""


def reviews_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed reviews the cleaning step drops, with the reason, written to
    their own table partitioned by date."""
    out = out_dir or job_dir(spark, "reviews_quarantine")
    landed = read_table(spark, base_dir, LANDING)
    cols = landed.columns
    rows = quarantined(landed)
    rows.write.mode("overwrite").partitionBy("date").parquet(out)
    return read_written(spark, out, rows).select(*cols, "reason")


def _versions(landed: DataFrame) -> DataFrame:
    """Cast and clean each landed version without dropping it; ``_keep``
    tells whether cleaning accepts it."""
    return clean_columns(validate(landed)).withColumn("_keep", valid_score()).select(*CLEAN_OUTPUT, "_keep")


def merge_landed(spark: SparkSession, landed: DataFrame, table: str, name: str | None = None) -> None:
    """Merge landed batches into the clean table keyed by review id: the latest
    landed version wins; a winning version that cleaning rejects removes the
    id (it stays as a tombstone so that an older version cannot return)."""
    merge_into(spark, table, _versions(landed.where(F.col("Id").isNotNull())), "Id", ["landed_at"], name=name)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, "Id", ["landed_at"]).where(F.col("_keep")).select(*CLEAN_OUTPUT)


def reviews_upsert_by_id(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean table keyed by review id, most recently landed version winning."""
    table = out_dir or job_dir(spark, "reviews_upsert_by_id")
    merge_landed(spark, read_table(spark, base_dir, LANDING), table)
    return read_upserted(spark, table)


REVIEWS_UPSERT_BY_ID_SQL = _CLEAN_SQL.replace(
    "FROM review_landing)",
    "FROM (SELECT * FROM review_landing WHERE Id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY Id ORDER BY landed_at DESC) = 1))",
) + "SELECT * FROM clean"


def contract_check(landed: DataFrame) -> DataFrame:
    """Per date and contract column: found type, action and values the cast
    turns into null."""
    report = contract_report(landed.drop("date"))
    lost = [
        F.sum(F.when(r["lost"], 1).otherwise(0)).alias(f"lost_{i}")
        for i, r in enumerate(report)
        if r["lost"] is not None
    ]
    per_date = landed.groupBy("date").agg(F.count(F.lit(1)).alias("_n"), *lost)
    entries = []
    for i, r in enumerate(report):
        entries.append(
            F.struct(
                F.lit(r["column_name"]).alias("column_name"),
                F.lit(r["expected_type"]).alias("expected_type"),
                F.lit(r["found_type"]).cast("string").alias("found_type"),
                F.lit(r["action"]).alias("action"),
                (F.col(f"lost_{i}") if r["lost"] is not None else F.lit(0)).cast("long").alias("nulls_made"),
            )
        )
    return per_date.select("date", F.explode(F.array(*entries)).alias("e")).select("date", "e.*")


def reviews_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every landed date against the nine-column review contract."""
    return contract_check(read_table(spark, base_dir, LANDING))


def _contract_check_sql() -> str:
    """DuckDB statement of the contract report over ``review_landing``: the
    found type comes from the catalog; a numeric column cast to int loses the
    values whose truncation does not fit."""
    names = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double"}
    found = "CASE data_type " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in names.items()) + " ELSE lower(data_type) END"
    parts = []
    for f in REVIEW_CONTRACT.fields:
        expected = f.dataType.simpleString()
        lost = (
            f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND TRY_CAST(trunc(TRY_CAST({f.name} AS DOUBLE)) AS INTEGER) IS NULL)"
            if expected == "int" else "0"
        )
        parts.append(f"""
SELECT date, '{f.name}' AS column_name, '{expected}' AS expected_type, t.found AS found_type,
       CASE WHEN t.found IS NULL THEN 'missing' WHEN t.found = '{expected}' THEN 'ok' ELSE 'cast' END AS action,
       CASE WHEN t.found IS NOT NULL AND t.found <> '{expected}' THEN {lost} ELSE 0 END AS nulls_made
FROM review_landing, (SELECT max({found}) AS found FROM information_schema.columns
                      WHERE table_name = 'review_landing' AND column_name = '{f.name}') t
GROUP BY date, t.found""")
    return "\nUNION ALL".join(parts)


REVIEWS_CONTRACT_CHECK_SQL = _contract_check_sql()


def schema_drift(groups: list[LandingGroup]) -> list[tuple]:
    """Per date folder: its schema group, the columns a cast must change and
    the columns missing from the contract."""
    rows = []
    for n, g in enumerate(groups):
        types = {f.name: f.dataType for f in g.schema.fields}
        missing = missing_columns(types)
        cast = [f.name for f in REVIEW_CONTRACT.fields if f.name in types and types[f.name] != f.dataType]
        for d in g.dates:
            rows.append((str(d), n, g.schema.simpleString(), bool(cast or missing), cast, missing, g.error))
    return rows


def landing_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group landed dates by physical schema and report, per date, whether and
    how the schema drifted from the review contract."""
    landed = read_table(spark, base_dir, LANDING)
    rows = schema_drift(table_groups(landed))
    return spark.createDataFrame(
        rows,
        "d string, schema_group int, physical_schema string, drifted boolean, cast_columns array<string>, missing_columns array<string>, error string",
    ).select(F.col("d").cast("date").alias("date"), "schema_group", "physical_schema", "drifted", "cast_columns", "missing_columns", "error")


def review_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review ids that break the primary-key rule in the landed batches: the
    null id and ids on more than one row, with distinct versions and dates.
    Versions are told apart by digests, so no text is shuffled."""
    landed = read_table(spark, base_dir, LANDING)
    version = [F.sha2(c, 256).alias(c) if c in ("Summary", "Text") else F.col(c) for c in landed.columns]
    return (
        landed.groupBy("Id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.struct(*version)).alias("versions"),
            F.countDistinct("date").alias("dates"),
        )
        .where(F.col("Id").isNull() | (F.col("rows") > 1))
    )


REVIEW_KEY_VIOLATIONS_SQL = """
SELECT Id, count(*) AS rows, count(DISTINCT (Id, ProductId, UserId, ProfileName, HelpfulnessNumerator,
       HelpfulnessDenominator, Score, Time, Summary, Text, date, landed_at)) AS versions,
       count(DISTINCT date) AS dates
FROM review_landing GROUP BY Id HAVING Id IS NULL OR count(*) > 1
"""


def landing_partition_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed date: files (distinct landing times), rows, distinct
    reviews, event-time range and landing-time range."""
    landed = read_table(spark, base_dir, LANDING)
    return landed.groupBy("date").agg(
        F.countDistinct("landed_at").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("Id").alias("reviews"),
        F.min("Time").alias("min_time"),
        F.max("Time").alias("max_time"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


LANDING_PARTITION_INVENTORY_SQL = """
SELECT date, count(DISTINCT landed_at) AS files, count(*) AS rows, count(DISTINCT Id) AS reviews,
       min(Time) AS min_time, max(Time) AS max_time, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM review_landing GROUP BY date
"""


def landing_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows whose event time is before the day of their folder, once
    per (Id, landed_at), with how many days late they are."""
    landed = read_table(spark, base_dir, LANDING)
    late = landed.where(F.col("Time") < date_to_epoch("date")).select("Id", "landed_at", "date", "Time")
    return late.dropDuplicates(["Id", "landed_at"]).select(
        "Id",
        "landed_at",
        "date",
        "Time",
        epoch_to_date("Time").alias("event_date"),
        F.datediff("date", epoch_to_date("Time")).alias("days_late"),
    )


LANDING_LATE_ROWS_SQL = """
SELECT DISTINCT Id, landed_at, date, Time,
       CAST(DATE '1970-01-01' + CAST(floor(Time / 86400) AS INTEGER) AS DATE) AS event_date,
       CAST(date - CAST(DATE '1970-01-01' + CAST(floor(Time / 86400) AS INTEGER) AS DATE) AS INTEGER) AS days_late
FROM review_landing
WHERE Time < CAST(date - DATE '1970-01-01' AS BIGINT) * 86400
"""
