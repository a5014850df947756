"""The plant catalog over time: its versions, what it said at any moment, and
how two of its versions differ.

The catalog starts as ``plants``; ``plant_changes`` then replaces, adds and
removes plants. Repeated deliveries of a change count once, and of changes to
one plant at the same moment the one with the greatest ``change_id`` counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowflow.operators.dedupe import keep_latest
from rowflow.operators.records import records_equal
from rowflow.operators.versions import as_of_join, validity_spans
from rowflow.plans.garden import LATEST_CHANGES_SQL, PLANT_FIELDS, apply_changes, latest_changes, readable_changes
from rowflow.session import fresh_dir
from rowflow.sources.tables import read_table, saved


def catalog_versions(plants: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state a plant was ever in: ``plant_id, valid_from, op, icon, name, duration``.

    ``valid_from`` is null for the state in the starting catalog. ``op`` is
    ``delete`` where the plant left the catalog.
    """
    first = plants.select("plant_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit("upsert").alias("op"), *PLANT_FIELDS)
    counted = keep_latest(readable_changes(changes), ["plant_id", "changed_at"], ["change_id"])
    return first.unionByName(counted.select("plant_id", F.col("changed_at").alias("valid_from"), "op", *PLANT_FIELDS))


# ---------------------------------------------------------------------------
# the history table


def plant_catalog_history_job(spark: SparkSession, plants: DataFrame, changes: DataFrame, output_dir: str) -> DataFrame:
    """Write one row per version of a plant with the span in which it held,
    ``valid_from`` inclusive to ``valid_to`` exclusive; null means open."""
    spans = validity_spans(catalog_versions(plants, changes), ["plant_id"], "valid_from", "valid_to")
    return saved(spans.where("op = 'upsert'").select("plant_id", "valid_from", "valid_to", *PLANT_FIELDS), output_dir)


def catalog_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The catalog as it stood at ``moment``, read from a history table."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select("plant_id", *PLANT_FIELDS)


def plant_catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    plants, changes = read_table(spark, tables_dir, "plants"), read_table(spark, tables_dir, "plant_changes")
    return plant_catalog_history_job(spark, plants, changes, fresh_dir(spark, "plant_catalog_history"))


VERSIONS_SQL = """
WITH c AS (
  SELECT plant_id, changed_at, max_by(struct_pack(op := lower(op), icon := icon, name := name, duration := duration), change_id) AS r
  FROM (SELECT DISTINCT * FROM plant_changes WHERE lower(op) IN ('upsert', 'delete')) GROUP BY ALL
), versions AS (
  SELECT plant_id, NULL::TIMESTAMP AS valid_from, 'upsert' AS op, icon, name, duration FROM plants
  UNION ALL SELECT plant_id, changed_at, r.op, r.icon, r.name, r.duration FROM c
), spans AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY plant_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions
)
"""

PLANT_CATALOG_HISTORY_SQL = VERSIONS_SQL + """
SELECT plant_id, valid_from, valid_to, icon, name, duration FROM spans WHERE op = 'upsert'
"""


# ---------------------------------------------------------------------------
# harvests with the catalog of their day


def harvest_enriched_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each harvest record with the name and duration that the catalog held when it was harvested.

    Both are null for a plant that the catalog did not hold at that moment.
    """
    harvest = read_table(spark, tables_dir, "harvest_log").select("harvest_id", "plant_id", "qty", "harvested_at")
    versions = catalog_versions(read_table(spark, tables_dir, "plants"), read_table(spark, tables_dir, "plant_changes"))
    versions = versions.select("plant_id", "valid_from", *[F.when(F.col("op") == "upsert", F.col(c)).alias(c) for c in ("name", "duration")])
    found = as_of_join(harvest, versions, ["plant_id"], "harvested_at", "valid_from")
    # Copies of a record meet the same version, so they can go last, when few columns are left.
    return found.select(*harvest.columns, "version.name", "version.duration").distinct()


HARVEST_ENRICHED_AS_OF_SQL = VERSIONS_SQL + """
SELECT h.harvest_id, h.plant_id, h.qty, h.harvested_at, s.name, s.duration
FROM (SELECT DISTINCT * FROM harvest_log) h LEFT JOIN spans s
  ON s.plant_id = h.plant_id AND s.op = 'upsert'
 AND (s.valid_from IS NULL OR s.valid_from <= h.harvested_at) AND (s.valid_to IS NULL OR s.valid_to > h.harvested_at)
"""


# ---------------------------------------------------------------------------
# the difference of two versions


def catalog_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """The changes that turn one catalog into another: ``plant_id, op, icon, name, duration``.

    ``upsert`` carries the new record of a plant that was added or differs in
    any field (a null equals only a null), ``delete`` stands for a plant that is
    gone. Equal plants have no row. Both catalogs hold a plant once.
    """
    before = old.select("plant_id", F.lit(True).alias("_before"), *[F.col(c).alias(f"_old_{c}") for c in PLANT_FIELDS])
    after = new.select("plant_id", F.lit(True).alias("_after"), *PLANT_FIELDS)
    same = F.col("_before").isNotNull() & F.col("_after").isNotNull() & records_equal([F.col(f"_old_{c}") for c in PLANT_FIELDS], [F.col(c) for c in PLANT_FIELDS])
    op = F.when(F.col("_after").isNull(), F.lit("delete")).otherwise(F.lit("upsert"))
    return before.join(after, "plant_id", "full").where(~same).select("plant_id", op.alias("op"), *PLANT_FIELDS)


def plant_catalog_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What separates the starting catalog from the one with all changes applied."""
    plants = read_table(spark, tables_dir, "plants")
    return catalog_difference(plants, apply_changes(plants, latest_changes(read_table(spark, tables_dir, "plant_changes"))))


PLANT_CATALOG_DIFF_SQL = LATEST_CHANGES_SQL.format(filter="") + """
SELECT coalesce(l.plant_id, p.plant_id) AS plant_id, l.op,
       CASE WHEN l.op = 'upsert' THEN l.icon END AS icon, CASE WHEN l.op = 'upsert' THEN l.name END AS name,
       CASE WHEN l.op = 'upsert' THEN l.duration END AS duration
FROM l LEFT JOIN plants p ON p.plant_id = l.plant_id
WHERE CASE WHEN l.op = 'delete' THEN p.plant_id IS NOT NULL
      ELSE p.plant_id IS NULL OR (l.icon, l.name, l.duration) IS DISTINCT FROM (p.icon, p.name, p.duration) END
"""
