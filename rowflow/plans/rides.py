"""Jobs over raw taxi-ride CSV lines (``ride_lines``) as they landed.

Lines are split on every comma (quotes mean nothing). *Rides* are the valid
parsed lines whose copy survives redelivery de-duplication: copies of one
line (same file, line number and text) keep the earliest arrival, ties by
smallest ``line_id``. De-duplication runs before parsing, so every line is
parsed once, and it is a map-side-combined aggregation, so the hot pickup
zone (a tenth of all lines) is never gathered in one task. Per-zone outputs
aggregate partially before their shuffle for the same reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowflow.functions.csv import decimal_or_null, field_or_default
from rowflow.functions.render import with_prefix
from rowflow.functions.text import strip_line_marks
from rowflow.functions.times import seconds, seconds_between
from rowflow.operators import ranking
from rowflow.operators.dedupe import keep_first
from rowflow.operators.merge import one_file_per_partition
from rowflow.operators.sweeps import peak_overlap, with_rank
from rowflow.session import checkpoint_root, fresh_dir
from rowflow.sources.tables import read_table, saved, spread_small_input
from rowflow.sources.text import read_text, read_text_per_file, write_text

# The 18 fields of a ride line, in order, as named by the files' header.
RIDE_FIELDS = [
    "vendor_id", "pickup_at", "dropoff_at", "passenger_count", "trip_miles", "rate_code",
    "store_flag", "pickup_zone", "dropoff_zone", "payment_type", "fare", "extra", "mta_tax",
    "tip", "tolls", "surcharge", "total_cost", "congestion",
]
INT_FIELDS = {"vendor_id", "rate_code", "pickup_zone", "dropoff_zone", "payment_type", "passenger_count"}
TIME_FIELDS = {"pickup_at", "dropoff_at"}
MONEY = "decimal(10,2)"
DECIMAL_FIELDS = {
    "trip_miles", "fare", "extra", "mta_tax", "tip", "tolls", "surcharge", "total_cost", "congestion",
}
OPTIONAL_FIELDS = {"passenger_count", "total_cost"}
COST_INDEX = 16

_INT_TEXT = r"\A-?[0-9]+\z"
_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_MONEY_TEXT = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_lines")


# ---------------------------------------------------------------------------
# positional cost field


def with_cost_field(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``cost_raw`` (piece 16 of the comma-split line, or ``'0.0'`` for a
    line with fewer pieces) and ``cost`` (its decimal reading, else null)."""
    line = strip_line_marks(F.col(value), bom=False)
    raw = field_or_default(line, COST_INDEX, "0.0")
    return lines.withColumn("cost_raw", raw).withColumn("cost", decimal_or_null(F.col("cost_raw")))


def ride_cost_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost field of every landed line, re-deliveries included."""
    return with_cost_field(_lines(spark, tables_dir)).select("line_id", "cost_raw", "cost")


def ride_cost_files(spark: SparkSession, csv_paths: str | list[str], output_dir: str) -> None:
    """Write the cost field of every line of CSV files to the text folder ``output_dir``."""
    write_text(with_cost_field(read_text(spark, csv_paths)).select("cost_raw"), output_dir)


def ride_cost_totals_job(spark: SparkSession, csv_dir: str, output_dir: str, *, keyed: bool = False) -> DataFrame:
    """Write the cost field of every line of a folder of CSV files as text, and total it per file.

    Returns ``file, lines, short, unreadable, total``: all lines of the file,
    those with too few fields, those whose cost is no number, and the sum of the
    others. ``file`` is the location of the file, or with ``keyed`` the key under
    which ``write_text_per_key`` wrote it. The costs are stored once, as the
    table ``output_dir/lines`` and as the text folder ``output_dir/costs``.
    """
    costs = with_cost_field(read_text_per_file(spark, csv_dir, "file", keyed=keyed))
    pieces = F.regexp_count("value", F.lit(",")) + 1
    costs = saved(costs.select("file", "cost_raw", "cost", (pieces <= COST_INDEX).alias("short")), f"{output_dir}/lines")
    write_text(costs.select("cost_raw"), f"{output_dir}/costs")
    return costs.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("short").alias("short"),
        F.count_if(F.col("cost").isNull()).alias("unreadable"), F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total"),
    )


RIDE_COST_FIELD_SQL = r"""
WITH l AS (SELECT line_id, string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM ride_lines),
c AS (SELECT line_id, CASE WHEN len(f) >= 17 THEN f[17] ELSE '0.0' END AS cost_raw FROM l)
SELECT line_id, cost_raw,
       CASE WHEN regexp_full_match(trim(cost_raw), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(cost_raw) AS DOUBLE)
       END AS cost
FROM c
"""


def sample_ride_costs(spark: SparkSession, tables_dir: str, k: int = 10, seed: int | None = None) -> DataFrame:
    """Uniform sample of ``k`` landed lines with their cost field, each logged
    as ``Taxi cost: <cost_raw>``."""
    base = fresh_dir(spark, "sample_ride_costs")
    costs = ride_cost_field(spark, tables_dir)
    ranking.sample_fixed(costs, k, ["line_id"], seed).write.parquet(f"{base}/sample")
    sample = spark.read.parquet(f"{base}/sample")
    write_text(sample.select(with_prefix("Taxi cost: ", F.col("cost_raw"))), f"{base}/log")
    return sample


# ---------------------------------------------------------------------------
# redelivery de-duplication


def first_copies(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no, value): the earliest-arriving copy, ties by
    smallest ``line_id``, all columns unchanged."""
    return keep_first(lines, ["file", "line_no", "value"], ["arrived_at", "line_id"])


def ride_redelivery_dedupe_job(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the first copy of every landed line to a Parquet table."""
    first_copies(lines).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def ride_redelivery_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ride_redelivery_dedupe_job(spark, _lines(spark, tables_dir), fresh_dir(spark, "ride_redelivery_dedupe"))


RIDE_REDELIVERY_DEDUPE_SQL = """
SELECT line_id, file, line_no, arrived_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY file, line_no, value ORDER BY arrived_at, line_id) AS rn
  FROM ride_lines) WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# parsing and validation


def _typed(name: str, text: Column) -> Column:
    """The typed value of one trimmed field, or null when its text is not of
    the field's form (an empty optional field is also null). The cast runs
    only on text that matched the form."""
    if name in INT_FIELDS:
        typed = F.when(text.rlike(_INT_TEXT), text.try_cast("int"))
    elif name in TIME_FIELDS:
        typed = F.when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))
    elif name in DECIMAL_FIELDS:
        typed = F.when(text.rlike(_MONEY_TEXT), text.try_cast(MONEY))
    else:
        typed = F.when(text != "", text)
    return typed


def is_skipped_line(value: Column) -> Column:
    """Empty lines and header lines (first field ``vendor_id``), which are
    neither rides nor rejects. Cheap enough to run in the scan."""
    line = strip_line_marks(value, bom=False)
    return (line == "") | (F.trim(F.get(F.split(line, ",", 2), 0)) == "vendor_id")


def parse_ride_lines(lines: DataFrame) -> DataFrame:
    """Classify and type landed lines.

    Adds ``kind`` (``skip`` for empty and header lines, ``valid`` or
    ``rejected``), ``reason`` (first failed check of a rejected line:
    ``field_count`` or ``bad_<field>``) and the 18 typed ride fields, null
    unless the line is valid. Fields are comma-split and space-trimmed.

    Each step is its own projection over the previous one, so the split,
    every field and every check are computed once per line.
    """
    staged = lines.withColumn("_line", strip_line_marks(F.col("value"), bom=False)).withColumn(
        "_f", F.transform(F.split(F.col("_line"), ",", -1), lambda x: F.trim(x))
    )
    staged = staged.select(
        "*",
        F.size("_f").alias("_n"),
        *[_typed(name, F.get(F.col("_f"), i)).alias(f"_t_{name}") for i, name in enumerate(RIDE_FIELDS)],
    )
    bad = []
    for i, name in enumerate(RIDE_FIELDS):
        ok = F.col(f"_t_{name}").isNotNull()
        if name in OPTIONAL_FIELDS:
            ok = ok | (F.get(F.col("_f"), i) == "")
        bad.append(F.when(~ok, F.lit(f"bad_{name}")))
    reason = F.when(F.col("_n") != len(RIDE_FIELDS), F.lit("field_count")).otherwise(F.coalesce(*bad))
    staged = staged.withColumn("_reason", reason).withColumn(
        "kind",
        F.when(is_skipped_line(F.col("value")), F.lit("skip"))
        .when(F.col("_reason").isNull(), F.lit("valid"))
        .otherwise(F.lit("rejected")),
    )
    valid = F.col("kind") == "valid"
    result = F.struct(
        F.col("kind"),
        F.when(F.col("kind") == "rejected", F.col("_reason")).alias("reason"),
        *[F.when(valid, F.col(f"_t_{n}")).alias(n) for n in RIDE_FIELDS],
    )
    # The result leaves through a one-row generator: filters on kind then
    # stay above it instead of being rewritten into the scan as one large
    # predicate that repeats the split and the checks for every field.
    return staged.select(*lines.columns, F.inline(F.array(result)))


def valid_rides(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "valid").select(
        "line_id", "file", "line_no", "arrived_at", *RIDE_FIELDS
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "rejected").select("line_id", "file", "line_no", "value", "reason")


def ride_lines_parse_job(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse landed lines once and write both outcomes in the same pass.

    ``output_dir`` becomes a table partitioned by ``kind``: ``kind=valid``
    holds the typed rides, ``kind=rejected`` the quarantined lines with their
    text and reason (see ``rides_path`` and ``quarantine_path``). Header and
    empty lines are skipped. Returns the rides table.
    """
    # Skipped lines are dropped first (a cheap test that runs in the scan), so
    # the full parse runs once per kept line, spread over all task slots.
    parsed = parse_ride_lines(spread_small_input(lines.where(~is_skipped_line(F.col("value")))))
    rejected = F.col("kind") == "rejected"
    parsed.select(
        "line_id", "file", "line_no", "arrived_at", *RIDE_FIELDS,
        F.when(rejected, F.col("value")).alias("value"), "reason", "kind",
    ).write.partitionBy("kind").parquet(output_dir)
    return read_rides_table(spark, output_dir)


def rides_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/kind=valid"


def quarantine_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/kind=rejected"


def _parsed_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The table with its schema stated, so that a kind without rows reads as empty."""
    types = {c: "int" for c in INT_FIELDS} | {c: "timestamp_ntz" for c in TIME_FIELDS} | {c: MONEY for c in DECIMAL_FIELDS}
    fields = [f"{c} {types.get(c, 'string')}" for c in RIDE_FIELDS]
    lines = ["line_id bigint", "file string", "line_no bigint", "arrived_at timestamp_ntz"]
    return spark.read.schema(", ".join([*lines, *fields, "value string", "reason string", "kind string"])).parquet(output_dir)


def read_rides_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return _parsed_table(spark, output_dir).where("kind = 'valid'").select("line_id", "file", "line_no", "arrived_at", *RIDE_FIELDS)


def read_quarantine_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return _parsed_table(spark, output_dir).where("kind = 'rejected'").select("line_id", "file", "line_no", "value", "reason")


def ride_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ride_lines_parse_job(spark, _lines(spark, tables_dir), fresh_dir(spark, "ride_lines_parse"))


RIDES_CTE = r"""
WITH l AS (
  SELECT line_id, file, line_no, arrived_at, regexp_replace(value, '\r$', '') AS line FROM ride_lines
), s AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM l
), v AS (
  SELECT *, line <> '' AND f[1] <> 'vendor_id' AS keep,
    len(f) = 18
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(f[2] AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(f[3] AS TIMESTAMP) IS NOT NULL
    AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
    AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[5] AS DECIMAL(10,2)) IS NOT NULL
    AND regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL
    AND f[7] <> ''
    AND regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[10], '-?[0-9]+') AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL
    AND list_bool_and([regexp_full_match(x, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(x AS DECIMAL(10,2)) IS NOT NULL
                       FOR x IN [f[11], f[12], f[13], f[14], f[15], f[16], f[18]]])
    AND (f[17] = '' OR (regexp_full_match(f[17], '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[17] AS DECIMAL(10,2)) IS NOT NULL))
    AS ok
  FROM s
), parsed AS (
  SELECT line_id, file, line_no, arrived_at,
    f[1]::INTEGER AS vendor_id, f[2]::TIMESTAMP AS pickup_at, f[3]::TIMESTAMP AS dropoff_at,
    NULLIF(f[4], '')::INTEGER AS passenger_count, f[5]::DECIMAL(10,2) AS trip_miles, f[6]::INTEGER AS rate_code,
    f[7] AS store_flag, f[8]::INTEGER AS pickup_zone, f[9]::INTEGER AS dropoff_zone, f[10]::INTEGER AS payment_type,
    f[11]::DECIMAL(10,2) AS fare, f[12]::DECIMAL(10,2) AS extra, f[13]::DECIMAL(10,2) AS mta_tax,
    f[14]::DECIMAL(10,2) AS tip, f[15]::DECIMAL(10,2) AS tolls, f[16]::DECIMAL(10,2) AS surcharge,
    NULLIF(f[17], '')::DECIMAL(10,2) AS total_cost, f[18]::DECIMAL(10,2) AS congestion
  FROM v WHERE keep AND ok
), firsts AS (
  SELECT line_id FROM (
    SELECT line_id, row_number() OVER (PARTITION BY file, line_no, value ORDER BY arrived_at, line_id) AS rn
    FROM ride_lines) WHERE rn = 1
), rides AS (
  SELECT * FROM parsed WHERE line_id IN (SELECT line_id FROM firsts)
)
"""

RIDE_LINES_PARSE_SQL = RIDES_CTE + "SELECT * FROM parsed"


def rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rides of the first copies of all landed lines."""
    # Copies share their text, so lines that cannot hold a ride go before copies are looked for.
    lines = _lines(spark, tables_dir).where("regexp_count(value, ',') = 17 AND NOT startswith(value, 'vendor_id')")
    return valid_rides(parse_ride_lines(first_copies(lines)))


# ---------------------------------------------------------------------------
# aggregates over rides


def _revenue(col: str = "total_cost") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(18,2)")


def ride_revenue_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides(spark, tables_dir).groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("rides"),
        _revenue().alias("revenue"),
        F.avg(F.col("total_cost").cast("double")).alias("mean_cost"),
    )


RIDE_REVENUE_PER_ZONE_SQL = RIDES_CTE + """
SELECT pickup_zone, count(*)::BIGINT AS rides, coalesce(sum(total_cost), 0)::DECIMAL(18,2) AS revenue,
       avg(total_cost::DOUBLE) AS mean_cost
FROM rides GROUP BY pickup_zone
"""


def zone_day_revenue(rides_df: DataFrame) -> DataFrame:
    """Rides and revenue per (pickup_zone, pickup_date); the date is that of
    ``pickup_at`` as written, whenever the line arrived."""
    return rides_df.groupBy("pickup_zone", F.to_date("pickup_at").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rides"), _revenue().alias("revenue")
    )


def ride_revenue_per_zone_day_job(spark: SparkSession, rides_df: DataFrame, output_dir: str) -> DataFrame:
    """Write daily zone revenue as a table partitioned by ``pickup_date``."""
    # The aggregate holds one row per zone and day: one file per day.
    daily = one_file_per_partition(zone_day_revenue(rides_df), "pickup_date")
    daily.write.partitionBy("pickup_date").parquet(output_dir)
    return spark.read.parquet(output_dir).select(
        "pickup_zone", F.col("pickup_date").cast("date"), "rides", "revenue"
    )


def ride_revenue_per_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ride_revenue_per_zone_day_job(spark, rides(spark, tables_dir), fresh_dir(spark, "ride_revenue_per_zone_day"))


RIDE_REVENUE_PER_ZONE_DAY_SQL = RIDES_CTE + """
SELECT pickup_zone, pickup_at::DATE AS pickup_date, count(*)::BIGINT AS rides,
       coalesce(sum(total_cost), 0)::DECIMAL(18,2) AS revenue
FROM rides GROUP BY 1, 2
"""


def ride_top_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the highest revenue, ties by zone."""
    per_zone = rides(spark, tables_dir).groupBy("pickup_zone").agg(_revenue().alias("revenue"))
    best = ranking.top_k(per_zone, [F.col("revenue").desc(), F.col("pickup_zone")], k)
    return best.select(F.col("rank").cast("int"), "pickup_zone", "revenue")


RIDE_TOP_ZONES_SQL = RIDES_CTE + """
, z AS (SELECT pickup_zone, coalesce(sum(total_cost), 0)::DECIMAL(18,2) AS revenue FROM rides GROUP BY 1)
SELECT rank::INTEGER AS rank, pickup_zone, revenue FROM (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, pickup_zone) AS rank FROM z) WHERE rank <= 10
"""


def ride_zone_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides(spark, tables_dir).groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("rides"))


RIDE_ZONE_PAIR_COUNTS_SQL = RIDES_CTE + """
SELECT pickup_zone, dropoff_zone, count(*)::BIGINT AS rides FROM rides GROUP BY 1, 2
"""


def ride_clock_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides whose dropoff comes before their pickup, with the (negative) seconds."""
    r = rides(spark, tables_dir).where(F.col("dropoff_at") < F.col("pickup_at"))
    return r.select(
        "line_id", "pickup_at", "dropoff_at",
        seconds_between("pickup_at", "dropoff_at").alias("seconds"),
    )


RIDE_CLOCK_ERRORS_SQL = RIDES_CTE + """
SELECT line_id, pickup_at, dropoff_at,
       ((epoch_us(dropoff_at) - epoch_us(pickup_at)) // 1000000)::BIGINT AS seconds
FROM rides WHERE dropoff_at < pickup_at
"""

_PARTS = ["fare", "extra", "mta_tax", "tip", "tolls", "surcharge", "congestion"]


def ride_total_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides whose total differs from the sum of its fare components."""
    parts = reduce(lambda a, b: a + b, [F.col(c) for c in _PARTS]).cast("decimal(12,2)")
    r = rides(spark, tables_dir).where(F.col("total_cost").isNotNull()).withColumn("parts", parts)
    diff = (F.col("total_cost") - F.col("parts")).cast("decimal(12,2)")
    return r.withColumn("diff", diff).where(F.col("diff") != 0).select("line_id", "total_cost", "parts", "diff")


RIDE_TOTAL_CONSISTENCY_CHECK_SQL = RIDES_CTE + """
, p AS (SELECT line_id, total_cost,
               (fare + extra + mta_tax + tip + tolls + surcharge + congestion)::DECIMAL(12,2) AS parts
        FROM rides WHERE total_cost IS NOT NULL)
SELECT line_id, total_cost, parts, (total_cost - parts)::DECIMAL(12,2) AS diff FROM p WHERE total_cost <> parts
"""


def ride_payment_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = rides(spark, tables_dir).withColumn("month", F.trunc(F.to_date("pickup_at"), "month"))
    return r.groupBy("month", "payment_type").agg(F.count(F.lit(1)).alias("rides"), _revenue().alias("revenue"))


RIDE_PAYMENT_MIX_MONTHLY_SQL = RIDES_CTE + """
SELECT date_trunc('month', pickup_at)::DATE AS month, payment_type, count(*)::BIGINT AS rides,
       coalesce(sum(total_cost), 0)::DECIMAL(18,2) AS revenue
FROM rides GROUP BY 1, 2
"""


def ride_cost_median_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of the non-null ride costs of every zone.

    ``percentile`` keeps a value-to-count map per group and merges partial
    maps, so a hot zone costs memory in its number of distinct costs, not rides.
    """
    costs = rides(spark, tables_dir).where(F.col("total_cost").isNotNull())
    return costs.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("total_cost").cast("double"), F.lit(0.5)).alias("median_cost"),
    )


RIDE_COST_MEDIAN_PER_ZONE_SQL = RIDES_CTE + """
SELECT pickup_zone, count(*)::BIGINT AS n, median(total_cost::DOUBLE) AS median_cost
FROM rides WHERE total_cost IS NOT NULL GROUP BY pickup_zone
"""


def sample_rides_per_zone(spark: SparkSession, tables_dir: str, k: int = 5, seed: int | None = None) -> DataFrame:
    """``min(k, n)`` rides of every pickup zone, uniform within the zone."""
    r = rides(spark, tables_dir).select("pickup_zone", "line_id")
    return ranking.sample_per_group(r, "pickup_zone", k, ["line_id"], seed)


def ride_cost_quantiles_approx(
    spark: SparkSession, tables_dir: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate cost quantiles; each is a ride cost with rank error at most
    ``1 / accuracy``."""
    from rowflow.operators.sketches import quantile_estimates

    costs = rides(spark, tables_dir).select(F.col("total_cost").cast("double").alias("cost")).where("cost IS NOT NULL")
    return quantile_estimates(costs, "cost", qs, accuracy, q="q", value="cost")


def ride_cost_linear_fit_job(spark: SparkSession, rides_df: DataFrame, model_dir: str) -> DataFrame:
    """Least-squares line ``total_cost = intercept + slope * trip_miles`` from
    one aggregation pass (means, covariance, variance); saved as a one-row
    model table. The slope is null when all distances are equal."""
    r = rides_df.where(F.col("total_cost").isNotNull()).select(
        F.col("trip_miles").cast("double").alias("x"), F.col("total_cost").cast("double").alias("y")
    )
    stats = r.agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    model = stats.select(
        (F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"), F.col("n")
    )
    model.write.parquet(model_dir)
    return spark.read.parquet(model_dir)


def ride_cost_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ride_cost_linear_fit_job(spark, rides(spark, tables_dir), fresh_dir(spark, "ride_cost_linear_fit"))


RIDE_COST_LINEAR_FIT_SQL = RIDES_CTE + """
SELECT regr_intercept(total_cost::DOUBLE, trip_miles::DOUBLE) AS intercept,
       regr_slope(total_cost::DOUBLE, trip_miles::DOUBLE) AS slope, count(*)::BIGINT AS n
FROM rides WHERE total_cost IS NOT NULL
"""


def ride_late_lines(spark: SparkSession, tables_dir: str, lag_seconds: int = 86_400) -> DataFrame:
    """Rides whose kept line arrived more than ``lag_seconds`` after pickup."""
    r = rides(spark, tables_dir)
    return r.where(F.col("arrived_at") - F.col("pickup_at") > seconds(lag_seconds)).select(
        "line_id", "pickup_at", "arrived_at", seconds_between("pickup_at", "arrived_at").alias("lag_seconds"),
    )


RIDE_LATE_LINES_SQL = RIDES_CTE + """
SELECT line_id, pickup_at, arrived_at, ((epoch_us(arrived_at) - epoch_us(pickup_at)) // 1000000)::BIGINT AS lag_seconds
FROM rides WHERE epoch_us(arrived_at) - epoch_us(pickup_at) > 86400::BIGINT * 1000000
"""


def _hourly_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per zone, day and hour of day: ``pickup_zone, day, hour, n``.

    The counts are small (zones x days x 24). Stored once in the checkpoint
    folder, they can be read several times without parsing the rides again.
    """
    picked = rides(spark, tables_dir).select("pickup_zone", F.to_date("pickup_at").alias("day"), F.hour("pickup_at").alias("hour"))
    checkpoint_root(spark)
    return picked.groupBy("pickup_zone", "day", "hour").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)


def forecast_day(hourly: DataFrame, day: Column, weeks: int = 4) -> DataFrame:
    """Expected rides of every zone in each of the 24 hours of ``day``: ``pickup_zone, hour, forecast``.

    The mean count of that hour over the last ``weeks`` weeks before ``day``,
    blended half and half with the mean over the same weekday in those weeks.
    Hours without rides count as zero.
    """
    past = hourly.where((F.col("day") >= F.date_sub(day, 7 * weeks)) & (F.col("day") < day))
    same_weekday = F.datediff(day, F.col("day")) % 7 == 0
    sums = past.groupBy("pickup_zone", "hour").agg(
        F.sum("n").alias("all_n"), F.sum(F.when(same_weekday, F.col("n")).otherwise(0)).alias("weekday_n")
    )
    zones = hourly.where(F.col("day") <= day).select("pickup_zone").distinct()
    hours = zones.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    forecast = (F.col("all_n") / (7 * weeks) + F.col("weekday_n") / weeks) / 2
    return hours.join(sums, ["pickup_zone", "hour"], "left").select(
        "pickup_zone", "hour", F.coalesce(forecast, F.lit(0.0)).alias("forecast")
    )


def _hour_start(day: Column) -> Column:
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.col("hour"), F.lit(0), F.lit(0)).alias("hour")


def ride_zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast rides per pickup zone and hour for the day after the last pickup."""
    hourly = _hourly_rides(spark, tables_dir)
    target = F.date_add(hourly.agg(F.max("day")).scalar(), 1)
    return forecast_day(hourly, target).select("pickup_zone", _hour_start(target), F.col("forecast").alias("forecast_rides"))


def ride_zone_demand_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast of the last full day from the days before it, next to what happened."""
    hourly = _hourly_rides(spark, tables_dir)
    target = F.date_sub(hourly.agg(F.max("day")).scalar(), 1)
    happened = hourly.where(F.col("day") == target).select("pickup_zone", "hour", "n")
    both = forecast_day(hourly, target).join(happened, ["pickup_zone", "hour"], "left")
    actual = F.coalesce("n", F.lit(0).cast("bigint"))
    return both.select(
        "pickup_zone", _hour_start(target), "forecast", actual.alias("actual"), F.abs(F.col("forecast") - actual).alias("abs_error")
    )


RIDE_ZONE_DEMAND_FORECAST_BACKTEST_SQL = RIDES_CTE + """
, h AS (SELECT pickup_zone, pickup_at::DATE AS day, hour(pickup_at) AS hour, count(*) AS n FROM rides GROUP BY ALL),
d AS (SELECT max(day) - 1 AS target FROM h),
cells AS (
  SELECT pickup_zone, target, r.hour::INTEGER AS hour
  FROM (SELECT DISTINCT pickup_zone, target FROM h, d WHERE day <= target), range(24) r(hour)
), sums AS (
  SELECT c.pickup_zone, c.target, c.hour,
         coalesce(sum(n) FILTER (WHERE day < target AND day >= target - 28), 0)::DOUBLE AS all_n,
         coalesce(sum(n) FILTER (WHERE day < target AND day >= target - 28 AND (target - day) % 7 = 0), 0)::DOUBLE AS weekday_n,
         coalesce(sum(n) FILTER (WHERE day = target), 0)::BIGINT AS actual
  FROM cells c LEFT JOIN h ON h.pickup_zone = c.pickup_zone AND h.hour = c.hour GROUP BY ALL
)
SELECT pickup_zone, target::TIMESTAMP + to_hours(hour) AS hour, all_n / 56 + weekday_n / 8 AS forecast, actual,
       abs(all_n / 56 + weekday_n / 8 - actual) AS abs_error
FROM sums
"""


def joined_sessions(runs: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join runs ``session_start, session_end, rides`` of the same ``keys`` that overlap or follow each other within the gap."""
    order = Window.partitionBy(*keys).orderBy("session_start")
    pause = F.col("session_start") - F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(pause < seconds(gap_seconds), 0).otherwise(1)
    numbered = runs.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("rides").alias("rides")
    ).drop("_session")


def daily_sessions(rides_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Runs of rides within each day: ``pickup_zone, day, session_start, session_end, rides``."""
    picked = rides_df.groupBy("pickup_zone", "pickup_at").agg(F.count(F.lit(1)).alias("rides"))
    single = picked.select(
        "pickup_zone", F.to_date("pickup_at").alias("day"), F.col("pickup_at").alias("session_start"),
        F.col("pickup_at").alias("session_end"), "rides",
    )
    return joined_sessions(single, ["pickup_zone", "day"], gap_seconds)


def ride_zone_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1_800) -> DataFrame:
    """Runs of rides per pickup zone whose pickups follow each other in less than ``gap_seconds``.

    Runs are found within each day first. Only these are then joined across
    midnight, so no task sorts all rides of a busy zone.
    """
    return joined_sessions(daily_sessions(rides(spark, tables_dir), gap_seconds).drop("day"), ["pickup_zone"], gap_seconds)


RIDE_ZONE_SESSIONS_SQL = RIDES_CTE + """
, g AS (
  SELECT pickup_zone, pickup_at,
         CASE WHEN epoch_us(pickup_at) - lag(epoch_us(pickup_at)) OVER (PARTITION BY pickup_zone ORDER BY pickup_at)
                   < 1800000000 THEN 0 ELSE 1 END AS begins
  FROM rides
), numbered AS (SELECT *, sum(begins) OVER (PARTITION BY pickup_zone ORDER BY pickup_at) AS session FROM g)
SELECT pickup_zone, min(pickup_at) AS session_start, max(pickup_at) AS session_end, count(*)::BIGINT AS rides
FROM numbered GROUP BY pickup_zone, session
"""


def ride_zone_peak_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most rides under way at the same moment per pickup zone and day, and when that first was."""
    return peak_overlap(rides(spark, tables_dir).select("pickup_zone", "pickup_at", "dropoff_at"), ["pickup_zone"], "pickup_at", "dropoff_at")


RIDE_ZONE_PEAK_OVERLAP_SQL = RIDES_CTE + """
, r AS (SELECT pickup_zone AS zone, pickup_at AS a, dropoff_at AS b FROM rides WHERE dropoff_at > pickup_at),
moments AS (SELECT DISTINCT zone, a::DATE AS day, a AS t FROM r UNION SELECT DISTINCT zone, a::DATE, a::DATE::TIMESTAMP FROM r),
n AS (SELECT m.zone, m.day, m.t, count(r.a) AS n FROM moments m LEFT JOIN r ON r.zone = m.zone AND r.a <= m.t AND r.b > m.t GROUP BY ALL)
SELECT zone AS pickup_zone, day, max(n)::BIGINT AS peak, arg_min(t, (-n, t)) AS peak_at FROM n GROUP BY zone, day
"""


def ride_cost_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ride with a cost and its rank among all of them, the dearest first."""
    costs = saved(rides(spark, tables_dir).select("line_id", "total_cost"), fresh_dir(spark, "ride_costs"))
    return with_rank(costs, "total_cost")


RIDE_COST_RANK_SQL = RIDES_CTE + """
SELECT line_id, total_cost, rank() OVER (ORDER BY total_cost DESC)::BIGINT AS rank FROM rides WHERE total_cost IS NOT NULL
"""
