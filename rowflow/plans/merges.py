"""Tables kept current by merging new batches in place.

* word counts: ``(word, n)`` spread over hash buckets of the word;
* daily zone revenue: ``(pickup_zone, pickup_date, rides, revenue)``
  partitioned by ``pickup_date``, with the first copies of all landed lines
  kept beside it so that re-delivered lines add nothing;
* the plant catalog: one row per plant spread over hash buckets of the id,
  each row remembering the change that wrote it, so an older change arriving
  late never overwrites a newer one, and deleted plants leave a tombstone.

Every merge goes through :func:`rowflow.operators.merge.merge_partitions`:
only touched partitions are rewritten and re-applying a batch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowflow.operators.merge import bucket_of, merge_partitions, read_if_exists, touched_partitions
from rowflow.plans import corpus as corpus_sql
from rowflow.plans.corpus import corpus_tokens, count_words
from rowflow.plans.garden import APPLY_LATEST_CHANGES_SQL, LATEST_CHANGES_SQL, PLANT_FIELDS, latest_changes
from rowflow.plans.rides import first_copies, parse_ride_lines, valid_rides, zone_day_revenue
from rowflow.session import fresh_dir
from rowflow.sources.tables import read_table

# ---------------------------------------------------------------------------
# word counts


def merge_word_counts(
    spark: SparkSession, table_dir: str, lines: DataFrame, batch_id: str, buckets: int = 64
) -> bool:
    """Add the word counts of a batch of corpus lines to the table: existing
    words grow, new words are inserted. Returns False if the batch was applied
    before (nothing changes then)."""

    def compute(current: DataFrame | None) -> DataFrame:
        delta = count_words(corpus_tokens(lines).select("word")).withColumn("bucket", bucket_of(F.col("word"), buckets))
        old = touched_partitions(current, delta, "bucket")
        merged = delta if old is None else delta.unionByName(old.select("word", "n", "bucket"))
        return merged.groupBy("bucket", "word").agg(F.sum("n").cast("bigint").alias("n"))

    return merge_partitions(spark, table_dir, batch_id, "bucket", compute)


def read_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/data").select("word", "n")


# ---------------------------------------------------------------------------
# daily zone revenue with late lines


def merge_ride_lines(
    spark: SparkSession, table_dir: str, lines: DataFrame, batch_id: str, redelivery_window_days: int | None = None
) -> bool:
    """Merge a batch of landed ride lines into the daily zone revenue table.

    Batches must be merged in arrival order. Lines whose copy was seen in an
    earlier batch add nothing; late rides add to the day of their pickup,
    however old. Only the days the batch touches are rewritten. With
    ``redelivery_window_days`` the check against earlier lines reads only
    those that arrived within that many days before the batch (row groups
    outside it are skipped by their statistics) instead of the whole history.
    """
    seen_dir = f"{table_dir}/seen"
    # With a word in front, Spark reads the name back as text and not as a number.
    this_batch = f"{seen_dir}/batch_id=batch {batch_id}"

    def compute(current: DataFrame | None) -> DataFrame:
        firsts = first_copies(lines)
        seen = read_if_exists(spark, seen_dir)
        if seen is not None:
            # A re-run of this batch must not count its own earlier copies as seen.
            seen = seen.where(F.col("batch_id") != f"batch {batch_id}")
            if redelivery_window_days is not None:
                start = firsts.agg(F.min("arrived_at")).scalar()
                seen = seen.where(F.col("arrived_at") >= start - F.expr(f"INTERVAL {int(redelivery_window_days)} DAYS"))
            firsts = firsts.join(seen.select("file", "line_no", "value"), ["file", "line_no", "value"], "left_anti")
        # Remember this batch's first copies; keyed by batch so a re-run replaces them.
        firsts.select("file", "line_no", "value", "line_id", "arrived_at").write.mode("overwrite").parquet(
            this_batch
        )
        fresh = spark.read.parquet(this_batch)
        delta = zone_day_revenue(valid_rides(parse_ride_lines(fresh.select("line_id", "file", "line_no", "arrived_at", "value"))))
        old = touched_partitions(current, delta, "pickup_date")
        merged = delta if old is None else delta.unionByName(old.select(*delta.columns))
        return merged.groupBy("pickup_zone", "pickup_date").agg(
            F.sum("rides").cast("bigint").alias("rides"), F.sum("revenue").cast("decimal(18,2)").alias("revenue")
        )

    return merge_partitions(spark, table_dir, batch_id, "pickup_date", compute)


def read_zone_days(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/data").select(
        "pickup_zone", F.col("pickup_date").cast("date"), "rides", "revenue"
    )


# ---------------------------------------------------------------------------
# plant catalog


def create_catalog(spark: SparkSession, table_dir: str, plants: DataFrame, buckets: int = 16) -> None:
    """Start a catalog table from ``plants``; its rows carry no change yet.

    A start that stopped half-way is completed by the next one, and a catalog
    that was started stays as it is.
    """
    rows = plants.select(
        "plant_id", *PLANT_FIELDS,
        F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"), bucket_of(F.col("plant_id"), buckets).alias("bucket"),
    )
    merge_partitions(spark, table_dir, "start", "bucket", lambda current: rows)


def merge_plant_changes(
    spark: SparkSession, table_dir: str, changes: DataFrame, batch_id: str, buckets: int = 16
) -> bool:
    """Apply a batch of catalog changes in any order: per plant, the change
    with the greatest (changed_at, change_id) wins, whether it sits in this
    batch or was applied before; deletes leave a tombstone row."""

    def compute(current: DataFrame | None) -> DataFrame:
        latest = latest_changes(changes).withColumn("bucket", bucket_of(F.col("plant_id"), buckets))
        old = touched_partitions(current, latest, "bucket")
        new = latest.select(
            "plant_id", "bucket", F.col("op").alias("_op"), F.col("changed_at").alias("_at"),
            F.col("change_id").alias("_id"), *[F.col(c).alias(f"_new_{c}") for c in PLANT_FIELDS],
        )
        if old is None:
            return new.select(
                "plant_id", *[F.col(f"_new_{c}").alias(c) for c in PLANT_FIELDS],
                F.col("_at").alias("changed_at"), F.col("_id").alias("change_id"),
                (F.col("_op") == "delete").alias("deleted"), "bucket",
            )
        joined = old.join(new, ["plant_id", "bucket"], "full")
        newer = F.col("_op").isNotNull() & (
            F.col("changed_at").isNull()
            | (F.col("_at") > F.col("changed_at"))
            | ((F.col("_at") == F.col("changed_at")) & (F.col("_id") > F.col("change_id")))
        )
        upsert = F.col("_op") == "upsert"
        return joined.select(
            "plant_id",
            *[F.when(newer, F.when(upsert, F.col(f"_new_{c}"))).otherwise(F.col(c)).alias(c) for c in PLANT_FIELDS],
            F.when(newer, F.col("_at")).otherwise(F.col("changed_at")).alias("changed_at"),
            F.when(newer, F.col("_id")).otherwise(F.col("change_id")).alias("change_id"),
            F.when(newer, ~upsert).otherwise(F.col("deleted")).alias("deleted"),
            "bucket",
        )

    return merge_partitions(spark, table_dir, batch_id, "bucket", compute)


def read_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Plants present in the catalog table (tombstones left out)."""
    return spark.read.parquet(f"{table_dir}/data").where(~F.col("deleted")).select("plant_id", *PLANT_FIELDS)


def plant_catalog_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the whole change feed into a catalog table started from ``plants``."""
    table_dir = table_dir or fresh_dir(spark, "plant_catalog")
    create_catalog(spark, table_dir, read_table(spark, tables_dir, "plants"))
    merge_plant_changes(spark, table_dir, read_table(spark, tables_dir, "plant_changes"), "plant_changes")
    return read_catalog(spark, table_dir)


PLANT_CATALOG_UPSERT_SQL = LATEST_CHANGES_SQL.format(filter="") + APPLY_LATEST_CHANGES_SQL

WORD_COUNT_TABLE_SQL = "SELECT word, n FROM (" + corpus_sql.WORD_COUNT_SQL + ")"
