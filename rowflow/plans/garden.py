"""Jobs over the garden tables: the plant catalog (``plants``), its change
feed (``plant_changes``), keep flags per duration (``duration_rules``) and the
growers' harvest log (``harvest_log``).

Repeated deliveries share an id and are identical rows; jobs that say
"deduplicated" keep one row per id. Per-plant work aggregates map-side before
shuffling, so the hot plants (a quarter of all harvest rows) never land whole
in one task, and catalog lookups join per-plant partial results, not raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowflow.functions.render import with_prefix
from rowflow.functions.text import first_char, trim_space
from rowflow.functions.times import seconds, seconds_between
from rowflow.operators import aggregate, lookup
from rowflow.operators.dedupe import drop_copies, keep_latest
from rowflow.operators.records import records_equal, render_record
from rowflow.operators.rows import keep_equal
from rowflow.operators.udfs import combine_per_key, user_filter, user_map
from rowflow.session import fresh_dir
from rowflow.sources.literal import literal_table
from rowflow.sources.tables import read_table

PLANT_FIELDS = ["icon", "name", "duration"]


def _harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "harvest_log")


def _plants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plants")


def _zero_sum(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------------------
# counts and sums over every harvest row (repeated deliveries included)


def produce_count_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.count_all(_harvest(spark, tables_dir))


PRODUCE_COUNT_GLOBAL_SQL = "SELECT count(*)::BIGINT AS n FROM harvest_log"


def produce_count_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per season label exactly as recorded; nulls form one group."""
    return aggregate.count_per_key(_harvest(spark, tables_dir), "season")


PRODUCE_COUNT_PER_SEASON_SQL = "SELECT season, count(*)::BIGINT AS n FROM harvest_log GROUP BY season"


def produce_count_per_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency table of produce icons (exact code points; nulls one group)."""
    return aggregate.count_per_element(_harvest(spark, tables_dir).select("icon"))


PRODUCE_COUNT_PER_ELEMENT_SQL = "SELECT icon, count(*)::BIGINT AS n FROM harvest_log GROUP BY icon"


def harvest_count_per_plant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.count_per_key(_harvest(spark, tables_dir), "plant_id")


HARVEST_COUNT_PER_PLANT_SQL = "SELECT plant_id, count(*)::BIGINT AS n FROM harvest_log GROUP BY plant_id"


def quantity_sum_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.sum_all(_harvest(spark, tables_dir), "qty").select(F.col("total").cast("bigint"))


QUANTITY_SUM_GLOBAL_SQL = "SELECT coalesce(sum(qty), 0)::BIGINT AS total FROM harvest_log"


def quantity_sum_per_produce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.sum_per_key(_harvest(spark, tables_dir), "icon", "qty").select(
        "icon", F.col("total").cast("bigint")
    )


QUANTITY_SUM_PER_PRODUCE_SQL = (
    "SELECT icon, coalesce(sum(qty), 0)::BIGINT AS total FROM harvest_log GROUP BY icon"
)


def quantity_mean_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.mean_all(_harvest(spark, tables_dir), "qty")


QUANTITY_MEAN_GLOBAL_SQL = "SELECT avg(qty)::DOUBLE AS mean FROM harvest_log"


def quantity_min_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.min_all(_harvest(spark, tables_dir), "qty", name="min_qty")


QUANTITY_MIN_GLOBAL_SQL = "SELECT min(qty)::BIGINT AS min_qty FROM harvest_log"


def _add(a: int, b: int) -> int:
    return a + b


def combine_user_function_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-plant total of ``qty`` folded with a user-supplied associative
    function (here whole-number addition), 0 when all values are null."""
    return combine_per_key(
        _harvest(spark, tables_dir), "plant_id", "qty", _add, T.LongType(), empty=0, out="total"
    )


COMBINE_USER_FUNCTION_PER_KEY_SQL = (
    "SELECT plant_id, coalesce(sum(qty), 0)::BIGINT AS total FROM harvest_log GROUP BY plant_id"
)


# ---------------------------------------------------------------------------
# deduplicated harvest records


def harvest_records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """One row per ``harvest_id`` with ``harvest_id`` and ``columns`` (all
    columns when none are named). Copies are identical rows, so dropping
    repeats of the projected rows is exact, and only the needed columns are
    read and shuffled."""
    df = _harvest(spark, tables_dir)
    if columns:
        df = df.select("harvest_id", *[c for c in columns if c != "harvest_id"])
    return drop_copies(df)


_DEDUPED_CTE = "WITH h AS (SELECT DISTINCT * FROM harvest_log)\n"


def harvest_dedupe_job(spark: SparkSession, harvest: DataFrame, output_dir: str) -> DataFrame:
    """Write one row per ``harvest_id`` to a Parquet table and read it back."""
    drop_copies(harvest).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def harvest_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harvest_dedupe_job(spark, _harvest(spark, tables_dir), fresh_dir(spark, "harvest_dedupe"))


HARVEST_DEDUPE_SQL = "SELECT DISTINCT * FROM harvest_log"


def harvest_weekly_per_plant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and quantity per plant and calendar week (named by its Monday) of the harvest."""
    recs = harvest_records(spark, tables_dir, "plant_id", "qty", "harvested_at")
    return recs.groupBy("plant_id", F.trunc(F.to_date("harvested_at"), "week").alias("week")).agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("total")
    )


HARVEST_WEEKLY_PER_PLANT_SQL = _DEDUPED_CTE + """
SELECT plant_id, date_trunc('week', harvested_at)::DATE AS week, count(*)::BIGINT AS records,
       coalesce(sum(qty), 0)::BIGINT AS total
FROM h GROUP BY 1, 2
"""


def harvest_late_records(spark: SparkSession, tables_dir: str, lag_seconds: int = 172_800) -> DataFrame:
    """Records received more than ``lag_seconds`` after their harvest, with the
    whole seconds between the two times."""
    recs = harvest_records(spark, tables_dir, "plant_id", "harvested_at", "recorded_at")
    return recs.where(F.col("recorded_at") - F.col("harvested_at") > seconds(lag_seconds)).select(
        "harvest_id",
        "plant_id",
        seconds_between("harvested_at", "recorded_at").alias("lag_seconds"),
    )


HARVEST_LATE_RECORDS_SQL = _DEDUPED_CTE + """
SELECT harvest_id, plant_id, ((epoch_us(recorded_at) - epoch_us(harvested_at)) // 1000000)::BIGINT AS lag_seconds
FROM h WHERE epoch_us(recorded_at) - epoch_us(harvested_at) > 172800::BIGINT * 1000000
"""


def clean_season(season: Column) -> Column:
    """Season label trimmed of white space and lower-cased, ``autumn`` read as
    ``fall``; null stays null."""
    s = F.lower(trim_space(season))
    return F.when(s == "autumn", F.lit("fall")).otherwise(s)


def harvest_per_season_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated records and quantities per cleaned season label."""
    recs = harvest_records(spark, tables_dir, "season", "qty").select(
        clean_season(F.col("season")).alias("season"), "qty"
    )
    return recs.groupBy("season").agg(F.count(F.lit(1)).alias("records"), _zero_sum("qty").alias("total"))


HARVEST_PER_SEASON_NORMALIZED_SQL = _DEDUPED_CTE + r"""
, t AS (SELECT lower(regexp_replace(season, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS s, qty FROM h)
, c AS (SELECT CASE WHEN s = 'autumn' THEN 'fall' ELSE s END AS season, qty FROM t)
SELECT season, count(*)::BIGINT AS records, coalesce(sum(qty), 0)::BIGINT AS total FROM c GROUP BY season
"""


def harvest_per_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated records and quantities per catalog duration (as stored);
    unknown plants and null durations form the null group.

    Records are first summed per plant (map-side), so the catalog join sees
    one row per plant instead of one per record.
    """
    per_plant = harvest_records(spark, tables_dir, "plant_id", "qty").groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("qty").alias("qty")
    )
    durations = _plants(spark, tables_dir).select("plant_id", "duration")
    joined = per_plant.join(durations, "plant_id", "left")
    return joined.groupBy("duration").agg(
        F.sum("records").cast("bigint").alias("records"), _zero_sum("qty").alias("total")
    )


HARVEST_PER_DURATION_SQL = _DEDUPED_CTE + """
SELECT p.duration, count(*)::BIGINT AS records, coalesce(sum(h.qty), 0)::BIGINT AS total
FROM h LEFT JOIN plants p USING (plant_id) GROUP BY p.duration
"""


def harvest_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated record with its plant's catalog name and duration."""
    recs = harvest_records(spark, tables_dir, "plant_id", "qty", "harvested_at")
    names = _plants(spark, tables_dir).select("plant_id", "name", "duration")
    return recs.join(names, "plant_id", "left").select(
        "harvest_id", "plant_id", "qty", "harvested_at", "name", "duration"
    )


HARVEST_ENRICHED_SQL = _DEDUPED_CTE + """
SELECT h.harvest_id, h.plant_id, h.qty, h.harvested_at, p.name, p.duration
FROM h LEFT JOIN plants p USING (plant_id)
"""


# ---------------------------------------------------------------------------
# catalog filters


def plants_filter_param(spark: SparkSession, tables_dir: str, duration: str = "perennial") -> DataFrame:
    return keep_equal(_plants(spark, tables_dir), "duration", duration)


PLANTS_FILTER_PARAM_SQL = "SELECT * FROM plants WHERE duration = 'perennial'"


def plants_filter_singleton(spark: SparkSession, tables_dir: str, side: DataFrame | None = None) -> DataFrame:
    """Plants whose duration equals the single value of a one-row side table
    (by default the literal table holding ``perennial``)."""
    if side is None:
        side = literal_table(spark, ["perennial"], "duration string")
    return lookup.singleton_filter(_plants(spark, tables_dir), "duration", side)


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "duration_rules")


def plants_filter_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants whose duration is one of the durations listed in the rules."""
    return lookup.membership_filter(_plants(spark, tables_dir), "duration", _rules(spark, tables_dir), "duration")


PLANTS_FILTER_MEMBERSHIP_SQL = (
    "SELECT * FROM plants WHERE duration IN (SELECT duration FROM duration_rules)"
)


def plants_filter_lookup_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants whose duration maps to true; fails on a duration without a rule."""
    return lookup.lookup_filter(
        _plants(spark, tables_dir), "duration", _rules(spark, tables_dir), "duration", "keep", on_missing="raise"
    )


def plants_filter_lookup_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants whose duration maps to true; missing durations count as false."""
    return lookup.lookup_filter(
        _plants(spark, tables_dir), "duration", _rules(spark, tables_dir), "duration", "keep", on_missing="false"
    )


PLANTS_FILTER_LOOKUP_DEFAULT_SQL = """
SELECT p.* FROM plants p JOIN (SELECT DISTINCT duration, keep FROM duration_rules) r USING (duration)
WHERE r.keep
"""


def _wanted(duration, wanted):
    return duration == wanted


def _upper(name):
    return name.upper()


def user_function_map_filter(spark: SparkSession, tables_dir: str, duration: str = "perennial") -> DataFrame:
    """User-written Python filter (with an extra argument) and map over plants."""
    kept = user_filter(_plants(spark, tables_dir).select("plant_id", "name", "duration"), _wanted, "duration", duration)
    return user_map(kept, _upper, "name", "name_upper", T.StringType()).select("plant_id", "name_upper")


# ---------------------------------------------------------------------------
# catalog records


def plant_record_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plant as one JSON object of icon, name and duration."""
    return _plants(spark, tables_dir).select("plant_id", render_record(PLANT_FIELDS).alias("rendered"))


def prefixed_log_lines(spark: SparkSession, tables_dir: str, prefix: str = "Plant: ") -> DataFrame:
    """One log line per plant: a fixed prefix and the plant's JSON rendering."""
    return _plants(spark, tables_dir).select(
        "plant_id", with_prefix(prefix, render_record(PLANT_FIELDS)).alias("line")
    )


def plants_count_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants per first code point of their name (case and spaces kept)."""
    keyed = _plants(spark, tables_dir).select(first_char(F.col("name")).alias("initial"))
    return aggregate.count_per_key(keyed, "initial")


PLANTS_COUNT_BY_INITIAL_SQL = (
    "SELECT substring(name, 1, 1) AS initial, count(*)::BIGINT AS n FROM plants GROUP BY 1"
)


# ---------------------------------------------------------------------------
# the change feed


def plant_changes_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_copies(read_table(spark, tables_dir, "plant_changes"))


PLANT_CHANGES_DEDUPE_SQL = "SELECT DISTINCT * FROM plant_changes"


def readable_changes(changes: DataFrame) -> DataFrame:
    """Upserts and deletes, copies counted once, with ``op`` in lower case."""
    c = drop_copies(changes).withColumn("op", F.lower(F.col("op")))
    return c.where(F.col("op").isin("upsert", "delete"))


def latest_changes(
    changes: DataFrame, *, until: dt.datetime | None = None, only_upserts: bool = False
) -> DataFrame:
    """The latest change per plant: greatest ``changed_at``, then greatest
    ``change_id``; copies count once and ``op`` is compared ignoring case
    (normalized to lower case). ``until`` keeps changes at or before it."""
    c = readable_changes(changes)
    if until is not None:
        c = c.where(F.col("changed_at") <= F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz"))
    if only_upserts:
        c = c.where(F.col("op") == "upsert")
    return keep_latest(c, ["plant_id"], ["changed_at", "change_id"])


def apply_changes(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalog after applying one latest change per plant: deletes remove,
    upserts insert or replace (nulls included), others keep their values."""
    cat = catalog.select("plant_id", *PLANT_FIELDS, F.lit(True).alias("_in_catalog"))
    ch = latest.select(
        "plant_id", F.col("op").alias("_op"), *[F.col(c).alias(f"_new_{c}") for c in PLANT_FIELDS]
    )
    joined = cat.join(ch, "plant_id", "full")
    changed = F.col("_op").isNotNull()
    return joined.where(F.coalesce(F.col("_op"), F.lit("upsert")) != "delete").select(
        "plant_id",
        *[F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in PLANT_FIELDS],
    )


def plant_catalog_as_of(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2026, 1, 1)
) -> DataFrame:
    """The catalog as it stood at ``as_of``: the latest change at or before it
    decides each changed plant; later changes are ignored."""
    latest = latest_changes(read_table(spark, tables_dir, "plant_changes"), until=as_of)
    return apply_changes(_plants(spark, tables_dir), latest)


LATEST_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT change_id, plant_id, lower(op) AS op, icon, name, duration, changed_at
           FROM plant_changes WHERE lower(op) IN ('upsert', 'delete') {filter}),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY changed_at DESC, change_id DESC) rn
                     FROM c) WHERE rn = 1)
"""

APPLY_LATEST_CHANGES_SQL = """
SELECT coalesce(l.plant_id, p.plant_id) AS plant_id,
       CASE WHEN l.op IS NULL THEN p.icon ELSE l.icon END AS icon,
       CASE WHEN l.op IS NULL THEN p.name ELSE l.name END AS name,
       CASE WHEN l.op IS NULL THEN p.duration ELSE l.duration END AS duration
FROM plants p FULL JOIN l ON p.plant_id = l.plant_id
WHERE coalesce(l.op, 'upsert') <> 'delete'
"""

PLANT_CATALOG_AS_OF_SQL = (
    LATEST_CHANGES_SQL.format(filter="AND changed_at <= TIMESTAMP '2026-01-01 00:00:00'") + APPLY_LATEST_CHANGES_SQL
)


def plant_record_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every catalog plant with an upsert, whether its record equals that
    of its latest upsert, field by field (null equals only null)."""
    latest = latest_changes(read_table(spark, tables_dir, "plant_changes"), only_upserts=True)
    up = latest.select("plant_id", *[F.col(c).alias(f"_u_{c}") for c in PLANT_FIELDS])
    joined = _plants(spark, tables_dir).join(up, "plant_id", "inner")
    same = records_equal([F.col(c) for c in PLANT_FIELDS], [F.col(f"_u_{c}") for c in PLANT_FIELDS])
    return joined.select("plant_id", same.alias("same"))


PLANT_RECORD_COMPARE_SQL = LATEST_CHANGES_SQL.format(filter="AND lower(op) = 'upsert'") + """
SELECT p.plant_id,
       (p.icon IS NOT DISTINCT FROM l.icon AND p.name IS NOT DISTINCT FROM l.name
        AND p.duration IS NOT DISTINCT FROM l.duration) AS same
FROM plants p JOIN l USING (plant_id)
"""


# ---------------------------------------------------------------------------
# taps


def keep_even_and_double(rows: DataFrame, col: str = "qty"):
    """Keep rows whose ``col`` is even and add ``doubled``, with a metrics tap
    after each step (row count, min, max and sum). Returns the DataFrame and
    the two observations, filled in by the first action over it."""
    from rowflow.operators.rows import keep_even, multiply
    from rowflow.operators.taps import tap

    evens, first = tap(keep_even(rows, col), "evens", col)
    doubled, second = tap(multiply(evens, col, 2, out="doubled"), "doubled", "doubled")
    return doubled, (first, second)


def even_quantities_doubled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest rows with an even quantity and that quantity doubled."""
    doubled, _ = keep_even_and_double(_harvest(spark, tables_dir).select("harvest_id", "qty"))
    return doubled


EVEN_QUANTITIES_DOUBLED_SQL = "SELECT harvest_id, qty, qty * 2 AS doubled FROM harvest_log WHERE qty % 2 = 0"
