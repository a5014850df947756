"""Continuous versions of the corpus, ride and garden jobs.

Every ``start_*`` function reads landed Parquet files from ``source_dir`` as
a stream with the table's explicit schema, keeps its progress and state in
``checkpoint_dir`` and returns the started ``StreamingQuery``. Stopping a query
and starting it again with the same folders resumes where it stopped: no
input row is lost or counted twice. ``trigger`` is passed to
``DataStreamWriter.trigger`` (default: process what is there, then stop).

Output tables are read with the matching ``read_*`` function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowflow.operators.merge import merge_partitions, read_if_exists, touched_partitions
from rowflow.plans import corpus as corpus_sql
from rowflow.plans import rides as rides_sql
from rowflow.plans.corpus import corpus_lines, corpus_tokens
from rowflow.plans.merges import create_catalog, merge_plant_changes, read_catalog
from rowflow.plans.rides import RIDE_FIELDS, daily_sessions, first_copies, is_skipped_line, joined_sessions, parse_ride_lines
from rowflow.session import path_exists
from rowflow.sources import schemas
from rowflow.streaming.sinks import batch_name, read_upserted, upsert_sink

_DEFAULT_TRIGGER = {"availableNow": True}


def landed_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def with_event_time(df: DataFrame, col: str) -> DataFrame:
    """Add ``_event_time``, the local timestamp ``col`` as a session-zone
    TIMESTAMP, because watermarks need that type. The mapping is monotone, so
    ordering and windows of days are kept."""
    return df.withColumn("_event_time", F.col(col).cast("timestamp"))


def _start(spark: SparkSession, writer, checkpoint_dir: str, trigger: dict | None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query. ``state_partitions`` sets the number of state-store
    partitions of a new stateful query (Spark takes it from
    ``spark.sql.shuffle.partitions`` when the query first starts and keeps it
    in the checkpoint afterwards); the session setting is restored at once,
    since a started query works on its own copy of the session."""
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or _DEFAULT_TRIGGER))
    if state_partitions is None:
        return writer.start()
    conf = spark.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


# ---------------------------------------------------------------------------
# corpus


def start_word_count(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    *, trigger: dict | None = None, max_files_per_trigger: int | None = None, state_partitions: int | None = None, buckets: int = 16,
) -> StreamingQuery:
    """Running word counts of streamed corpus lines, kept in a keyed table.

    The counts live in the query's state store; each micro-batch upserts the
    words whose count changed into the table at ``table_dir``.
    """
    lines = landed_stream(spark, source_dir, schemas.TEXT_LINES, max_files_per_trigger)
    counts = corpus_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_sink(table_dir, ["word"], buckets=buckets))
    return _start(spark, writer, checkpoint_dir, trigger, state_partitions)


def read_word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    return _or_empty(spark, read_upserted(spark, table_dir, ["word", "n"]), "word string, n bigint")


def start_copy_non_empty_lines(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    *, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every non-empty streamed corpus line (``line_id, line``) to the
    Parquet folder ``output_dir``; the file sink's commit log makes it
    exactly-once across restarts."""
    lines = corpus_lines(landed_stream(spark, source_dir, schemas.TEXT_LINES, max_files_per_trigger))
    kept = lines.where(F.col("line") != "").select("line_id", "line")
    writer = kept.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _start(spark, writer, checkpoint_dir, trigger)


def read_copied_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    return _or_empty(spark, read_if_exists(spark, output_dir), "line_id bigint, line string")


# ---------------------------------------------------------------------------
# rides


def start_ride_dedupe(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    *, redelivery_window_days: int | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emit the first-arriving copy of every streamed ride line once.

    Each micro-batch keeps the earliest copy per (file, line_no, value) among
    its own lines (ties by line_id), drops lines already emitted, and writes
    the rest to ``output_dir/batch_id=<stream>-<id>`` (a replay overwrites its own
    folder, and streams that share an output folder keep apart). Lines must stream in arrival order. With
    ``redelivery_window_days`` the check against emitted lines only reads
    those that arrived within that many days before the batch (row groups
    outside it are skipped by their statistics).
    """
    lines = landed_stream(spark, source_dir, schemas.RIDE_LINES, max_files_per_trigger)
    key = ["file", "line_no", "value"]

    def write(batch: DataFrame, batch_id: int) -> None:
        s, name = batch.sparkSession, batch_name(batch, batch_id)
        firsts = first_copies(batch)
        emitted = read_if_exists(s, output_dir)
        if emitted is not None:
            emitted = emitted.where(F.col("batch_id").cast("string") != name)
            if redelivery_window_days is not None:
                start = firsts.agg(F.min("arrived_at")).scalar()
                emitted = emitted.where(F.col("arrived_at") >= start - F.expr(f"INTERVAL {int(redelivery_window_days)} DAYS"))
            firsts = firsts.join(emitted.select(*key), key, "left_anti")
        firsts.write.mode("overwrite").parquet(f"{output_dir}/batch_id={name}")

    writer = lines.writeStream.foreachBatch(write)
    return _start(spark, writer, checkpoint_dir, trigger)


def read_ride_dedupe(spark: SparkSession, output_dir: str) -> DataFrame:
    cols = "line_id bigint, file string, line_no bigint, arrived_at timestamp_ntz, value string"
    got = read_if_exists(spark, output_dir)
    return _or_empty(spark, None if got is None else got.select("line_id", "file", "line_no", "arrived_at", "value"), cols)


def start_ride_parse(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
    *, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse streamed ride lines as they land into one Parquet sink
    partitioned by ``kind``: ``valid`` rows hold the typed ride,
    ``rejected`` rows the raw line and a reason. Header and empty lines are
    skipped; every landed line is processed exactly once."""
    lines = landed_stream(spark, source_dir, schemas.RIDE_LINES, max_files_per_trigger)
    parsed = parse_ride_lines(lines.where(~is_skipped_line(F.col("value"))))
    rejected = F.col("kind") == "rejected"
    out = parsed.select(
        "line_id", "file", "line_no", "arrived_at", *RIDE_FIELDS,
        F.when(rejected, F.col("value")).alias("value"), "reason", "kind",
    )
    writer = out.writeStream.format("parquet").option("path", output_dir).partitionBy("kind").outputMode("append")
    return _start(spark, writer, checkpoint_dir, trigger)


def read_parsed_rides(spark: SparkSession, output_dir: str) -> DataFrame:
    got = read_if_exists(spark, output_dir)
    if got is None:
        return spark.createDataFrame([], "line_id bigint")
    return got.where(F.col("kind") == "valid").select("line_id", "file", "line_no", "arrived_at", *RIDE_FIELDS)


def read_ride_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    got = read_if_exists(spark, output_dir)
    if got is None:
        return spark.createDataFrame([], "line_id bigint")
    return got.where(F.col("kind") == "rejected").select("line_id", "file", "line_no", "value", "reason")


def _once(stream: DataFrame, key: list[str], order: str, window: str | None) -> DataFrame:
    """The first copy of every streamed row with the same ``key``.

    The state remembers every key, so neither late copies nor late rows are
    misjudged. With a ``window`` it forgets keys that long after their
    ``order`` time; rows that are later than that are dropped.
    """
    if window is None:
        return stream.dropDuplicates(key)
    timed = with_event_time(stream, order).withWatermark("_event_time", window)
    return timed.dropDuplicatesWithinWatermark(key).drop("_event_time")


def _hour(col: str) -> Column:
    """A timestamp without zone cut to its hour, whatever the session's time zone."""
    return F.expr(f"{col} - make_dt_interval(0, 0, minute({col}), extract(SECOND FROM {col}))")


def start_ride_zone_hourly(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    *, redelivery_window: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Hourly rides and revenue per pickup zone, by pickup hour (event time),
    kept in a table partitioned by pickup month.

    Re-delivered copies are dropped however late they come, unless
    ``redelivery_window`` limits how long lines are remembered. The hourly aggregate is
    never closed, so lines landing days late still update their own hour;
    its state holds one row per (zone, hour). Each micro-batch upserts the
    changed hours, rewriting only the months they fall in.
    """
    lines = landed_stream(spark, source_dir, schemas.RIDE_LINES, max_files_per_trigger)
    able = lines.where("regexp_count(value, ',') = 17 AND NOT startswith(value, 'vendor_id')")
    unique = _once(able, ["file", "line_no", "value"], "arrived_at", redelivery_window)
    parsed = parse_ride_lines(unique).where(F.col("kind") == "valid")
    hourly = parsed.groupBy("pickup_zone", _hour("pickup_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum("total_cost"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )
    sink = upsert_sink(table_dir, ["pickup_zone", "hour"], partition_col="month",
                       partition_of=lambda df: F.trunc(F.to_date(df["hour"]), "month"))
    writer = hourly.writeStream.outputMode("update").foreachBatch(sink)
    return _start(spark, writer, checkpoint_dir, trigger, state_partitions)


def read_ride_zone_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    got = read_upserted(spark, table_dir, ["pickup_zone", "hour", "rides", "revenue"])
    return _or_empty(spark, None if got is None else got.withColumn("hour", F.col("hour").cast("timestamp_ntz")),
                     "pickup_zone int, hour timestamp_ntz, rides bigint, revenue decimal(18,2)")


def start_ride_zone_sessions(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    *, gap_seconds: int = 1_800, redelivery_window: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Runs of rides per pickup zone whose pickups follow each other in less than ``gap_seconds``, late rides included.

    The table at ``table_dir`` holds the runs of every zone and day, few and
    short rows however many rides there are. Each micro-batch adds its rides as
    runs of their own and joins them with those of the same days, so a late
    ride can lengthen a run or close the gap between two, which one row then
    replaces. Runs that meet at midnight are joined when the table is read.
    Re-delivered copies are dropped as in ``start_ride_zone_hourly``.
    """
    lines = landed_stream(spark, source_dir, schemas.RIDE_LINES, max_files_per_trigger)
    able = lines.where("regexp_count(value, ',') = 17 AND NOT startswith(value, 'vendor_id')")
    landed = parse_ride_lines(_once(able, ["file", "line_no", "value"], "arrived_at", redelivery_window)).where("kind = 'valid'")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read for its months, then for its rides
        try:
            new = daily_sessions(batch, gap_seconds).withColumn("month", F.trunc("day", "month"))

            def compute(current: DataFrame | None) -> DataFrame:
                old = touched_partitions(current, new, "month")
                runs = new if old is None else new.unionByName(old.select(*[F.col(c).cast(t) for c, t in new.dtypes]))
                return joined_sessions(runs, ["pickup_zone", "day", "month"], gap_seconds)

            if not batch.isEmpty():
                merge_partitions(batch.sparkSession, table_dir, batch_name(batch, batch_id), "month", compute)
        finally:
            batch.unpersist()

    return _start(spark, landed.select("pickup_zone", "pickup_at").writeStream.foreachBatch(write), checkpoint_dir, trigger, state_partitions)


def read_ride_zone_sessions(spark: SparkSession, table_dir: str, gap_seconds: int = 1_800) -> DataFrame:
    """The sessions of all rides that landed so far; give the ``gap_seconds`` that the stream was started with."""
    runs = read_upserted(spark, table_dir, ["pickup_zone", "session_start", "session_end", "rides"])
    runs = _or_empty(spark, runs, "pickup_zone int, session_start timestamp_ntz, session_end timestamp_ntz, rides bigint")
    return joined_sessions(runs, ["pickup_zone"], gap_seconds)


# ---------------------------------------------------------------------------
# garden


def start_harvest_totals(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    *, copy_window: str | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Per-plant record counts and quantity totals from streamed harvest
    records, each ``harvest_id`` counted once.

    Records may come in any order. A ``copy_window`` of recorded time bounds
    the state for streams in ``recorded_at`` order: a record more than that
    behind the newest one already seen is dropped.
    """
    recs = landed_stream(spark, source_dir, schemas.HARVEST_LOG, max_files_per_trigger)
    unique = _once(recs, ["harvest_id"], "recorded_at", copy_window)
    totals = unique.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("total")
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(upsert_sink(table_dir, ["plant_id"]))
    return _start(spark, writer, checkpoint_dir, trigger, state_partitions)


def read_harvest_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return _or_empty(spark, read_upserted(spark, table_dir, ["plant_id", "records", "total"]),
                     "plant_id bigint, records bigint, total bigint")


def on_time(lateness_days: int = 7):
    """A record is on time when recorded before the end of its harvest day
    plus ``lateness_days`` days."""
    deadline = F.to_timestamp_ntz(F.date_add(F.to_date("harvested_at"), lateness_days + 1).cast("string"))
    return F.col("recorded_at") < deadline


def start_harvest_daily(
    spark: SparkSession, source_dir: str, table_dir: str, late_dir: str, checkpoints_dir: str,
    *, lateness_days: int = 7, copy_window: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Daily harvest totals over on-time records, and a side table of the
    records that came too late. Two queries over the same stream, each with
    its own checkpoint under ``checkpoints_dir``.

    Whether a record is on time is decided by its own two timestamps, not by
    the stream's progress; ``copy_window`` only bounds the de-duplication
    state, as in ``start_harvest_totals``.
    """
    recs = landed_stream(spark, source_dir, schemas.HARVEST_LOG, max_files_per_trigger)
    unique = _once(recs, ["harvest_id"], "recorded_at", copy_window)
    ok = on_time(lateness_days)
    daily = unique.where(ok).groupBy(F.to_date("harvested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("total")
    )
    totals_q = _start(
        spark,
        daily.writeStream.outputMode("update").foreachBatch(
            upsert_sink(table_dir, ["day"], partition_col="month", partition_of=lambda df: F.trunc(df["day"], "month"))
        ),
        f"{checkpoints_dir}/daily", trigger, state_partitions,
    )
    late_q = _start(
        spark,
        unique.where(~ok).writeStream.format("parquet").option("path", late_dir).outputMode("append"),
        f"{checkpoints_dir}/late", trigger, state_partitions,
    )
    return totals_q, late_q


def read_harvest_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    got = read_upserted(spark, table_dir, ["day", "records", "total"])
    return _or_empty(spark, None if got is None else got.withColumn("day", F.col("day").cast("date")),
                     "day date, records bigint, total bigint")


def start_plant_catalog_upsert(
    spark: SparkSession, plants: DataFrame, source_dir: str, table_dir: str, checkpoint_dir: str,
    *, trigger: dict | None = None, max_files_per_trigger: int | None = None, buckets: int = 16,
) -> StreamingQuery:
    """Apply streamed catalog changes to the catalog table as they arrive, in
    any order: each micro-batch is merged by change version, so an older
    change arriving late never overwrites a newer one. The table is started
    from ``plants`` on the first run."""
    # A start that stopped half-way leaves a folder without this mark.
    if not path_exists(spark, f"{table_dir}/data/_SUCCESS"):
        create_catalog(spark, table_dir, plants, buckets=buckets)
    changes = landed_stream(spark, source_dir, schemas.PLANT_CHANGES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_plant_changes(batch.sparkSession, table_dir, batch, batch_name(batch, batch_id), buckets=buckets)

    return _start(spark, changes.writeStream.foreachBatch(write), checkpoint_dir, trigger)


def read_plant_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_catalog(spark, table_dir)


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# what each stream's output table holds once every row has been processed

WORD_COUNT_STREAM_SQL = "SELECT word, n FROM (" + corpus_sql.WORD_COUNT_SQL + ")"

RIDE_PARSE_STREAM_SQL = rides_sql.RIDES_CTE + "SELECT line_id, pickup_zone, pickup_at, total_cost FROM parsed"

RIDE_ZONE_HOURLY_STREAM_SQL = rides_sql.RIDES_CTE + """
SELECT pickup_zone, date_trunc('hour', pickup_at) AS hour, count(*)::BIGINT AS rides,
       coalesce(sum(total_cost), 0)::DECIMAL(18,2) AS revenue
FROM rides GROUP BY 1, 2
"""

HARVEST_TOTALS_STREAM_SQL = """
SELECT plant_id, count(*)::BIGINT AS records, coalesce(sum(qty), 0)::BIGINT AS total
FROM (SELECT DISTINCT * FROM harvest_log) GROUP BY plant_id
"""

HARVEST_DAILY_STREAM_SQL = """
SELECT harvested_at::DATE AS day, count(*)::BIGINT AS records, coalesce(sum(qty), 0)::BIGINT AS total
FROM (SELECT DISTINCT * FROM harvest_log)
WHERE recorded_at < (harvested_at::DATE + INTERVAL 8 DAY)
GROUP BY 1
"""
