"""Taxi-ride jobs: positional cost field, parsing, redelivery de-duplication
and the aggregates over rides."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowflow.plans import rides
from tests.conftest import assert_same, rows_of, sql_rows

ORACLE_JOBS = [
    (rides.ride_cost_field, rides.RIDE_COST_FIELD_SQL),
    (rides.ride_redelivery_dedupe, rides.RIDE_REDELIVERY_DEDUPE_SQL),
    (rides.ride_lines_parse, rides.RIDE_LINES_PARSE_SQL),
    (rides.ride_revenue_per_zone, rides.RIDE_REVENUE_PER_ZONE_SQL),
    (rides.ride_revenue_per_zone_day, rides.RIDE_REVENUE_PER_ZONE_DAY_SQL),
    (rides.ride_top_zones, rides.RIDE_TOP_ZONES_SQL),
    (rides.ride_zone_pair_counts, rides.RIDE_ZONE_PAIR_COUNTS_SQL),
    (rides.ride_clock_errors, rides.RIDE_CLOCK_ERRORS_SQL),
    (rides.ride_total_consistency_check, rides.RIDE_TOTAL_CONSISTENCY_CHECK_SQL),
    (rides.ride_payment_mix_monthly, rides.RIDE_PAYMENT_MIX_MONTHLY_SQL),
    (rides.ride_cost_median_per_zone, rides.RIDE_COST_MEDIAN_PER_ZONE_SQL),
    (rides.ride_cost_linear_fit, rides.RIDE_COST_LINEAR_FIT_SQL),
    (rides.ride_late_lines, rides.RIDE_LATE_LINES_SQL),
    (rides.ride_zone_demand_forecast_backtest, rides.RIDE_ZONE_DEMAND_FORECAST_BACKTEST_SQL),
    (rides.ride_zone_sessions, rides.RIDE_ZONE_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_JOBS, ids=[j.__name__ for j, _ in ORACLE_JOBS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_oracle(spark, job, sql, which, request):
    tables = request.getfixturevalue("sf001" if which == "sf0.01" else "odd")
    assert_same(job(spark, tables), tables, sql)


def test_cost_field_edge_cases(spark):
    # Made-up CSV lines: short, empty piece, header text, quoted comma, padding.
    lines = [
        (1, ",".join(["x"] * 16)),
        (2, ",".join(["x"] * 16 + ["12.5", "0"])),
        (3, ",".join(["x"] * 16 + ["", "0"])),
        (4, ",".join(["x"] * 16 + ["total_cost", "0"])),
        (5, '"1, resent",' + ",".join(["x"] * 15 + ["7.00", "0"])),
        (6, ""),
        (7, ",".join(["x"] * 16 + [" 3.25 ", "0"]) + "\r"),
        (8, ",".join(["x"] * 16 + ["n/a"])),
    ]
    df = spark.createDataFrame(lines, "line_id long, value string")
    got = {r[0]: (r[1], r[2]) for r in rides.with_cost_field(df).select("line_id", "cost_raw", "cost").collect()}
    assert got[1] == ("0.0", 0.0)
    assert got[2] == ("12.5", 12.5)
    assert got[3] == ("", None)
    assert got[4] == ("total_cost", None)
    assert got[5] == ("x", None)
    assert got[6] == ("0.0", 0.0)
    assert got[7] == (" 3.25 ", 3.25)
    assert got[8] == ("n/a", None)


def test_parse_reasons_and_skips(spark):
    good = "2,2025-07-05 09:21:01,2025-07-05 09:27:19,1,0.94,1,N,132,147,1,8.45,0.50,0.50,0.42,17.50,1.00,30.87,2.50"
    fields = good.split(",")
    bad_time = ",".join(fields[:1] + ["2025-02-30 10:00:00"] + fields[2:])
    padded = ",".join(f" {f} " for f in fields) + "\r"
    empty_optional = ",".join(fields[:3] + [""] + fields[4:16] + [""] + fields[17:])
    rows = [
        (1, "vendor_id,pickup_at"), (2, ""), (3, "\r"), (4, good), (5, good[:40]), (6, bad_time),
        (7, padded), (8, empty_optional), (9, good + ",free text"), (10, " "),
    ]
    df = spark.createDataFrame(
        [(i, "f", i, None, v) for i, v in rows], "line_id long, file string, line_no long, arrived_at timestamp_ntz, value string"
    )
    got = {r["line_id"]: r for r in rides.parse_ride_lines(df).collect()}
    assert [got[i]["kind"] for i in (1, 2, 3)] == ["skip"] * 3
    assert got[4]["kind"] == "valid" and str(got[4]["total_cost"]) == "30.87"
    assert got[5]["reason"] == "field_count"
    assert got[6]["reason"] == "bad_pickup_at"
    assert got[7]["kind"] == "valid" and got[7]["pickup_zone"] == 132
    assert got[8]["kind"] == "valid" and got[8]["passenger_count"] is None and got[8]["total_cost"] is None
    assert got[9]["reason"] == "field_count"
    assert got[10]["reason"] == "field_count"


def test_quarantine_holds_every_rejected_line(spark, sf001, tmp_path):
    out = str(tmp_path / "parsed")
    rides.ride_lines_parse_job(spark, rides._lines(spark, sf001), out)
    quarantined = rides.read_quarantine_table(spark, out)
    valid = rides.read_rides_table(spark, out)
    total = spark.read.parquet(f"{sf001}/ride_lines.parquet")
    skipped = total.where(
        (F.regexp_replace("value", r"\r\z", "") == "")
        | (F.trim(F.split(F.regexp_replace("value", r"\r\z", ""), ",")[0]) == "vendor_id")
    )
    assert quarantined.count() + valid.count() + skipped.count() == total.count()
    assert quarantined.where(F.col("reason").isNull() | F.col("value").isNull()).count() == 0


def test_quantiles_within_rank_error(spark, sf001):
    got = rows_of(rides.ride_cost_quantiles_approx(spark, sf001))
    costs = sorted(r[0] for r in sql_rows(sf001, rides.RIDES_CTE + "SELECT total_cost::DOUBLE FROM rides WHERE total_cost IS NOT NULL"))
    n = len(costs)
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    for q, c in got:
        assert c in costs
        below = sum(1 for x in costs if x < c)
        at_most = sum(1 for x in costs if x <= c)
        assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_sample_per_zone_sizes(spark, sf001):
    got = rides.sample_rides_per_zone(spark, sf001, seed=3)
    sizes = {r[0]: r[1] for r in got.groupBy("pickup_zone").count().collect()}
    expect = {z: min(5, n) for z, n in sql_rows(sf001, rides.RIDES_CTE + "SELECT pickup_zone, count(*) FROM rides GROUP BY 1")}
    assert sizes == expect
    ids = [r[1] for r in got.collect()]
    assert len(ids) == len(set(ids))


def test_sample_ride_costs(spark, sf001):
    got = rows_of(rides.sample_ride_costs(spark, sf001, seed=11))
    assert len(got) == 10 and len({r[0] for r in got}) == 10
    assert set(got) <= set(sql_rows(sf001, rides.RIDE_COST_FIELD_SQL))


def test_lines_without_a_ride_give_empty_tables(spark, sf001, tmp_path):
    none = spark.read.parquet(f"{sf001}/ride_lines.parquet").where("value = ''")
    out = str(tmp_path / "parsed")
    assert rides.ride_lines_parse_job(spark, none, out).count() == 0
    assert rides.read_quarantine_table(spark, out).count() == 0


def test_costs_of_csv_files(spark, tmp_path):
    # Made-up CSV lines: a full one and one that is cut short.
    source, out = tmp_path / "rides.csv", str(tmp_path / "costs")
    source.write_text(",".join(["x"] * 16 + ["7.25", "0"]) + "\r\nx,y\r\n")
    rides.ride_cost_files(spark, str(source), out)
    assert sorted(r[0] for r in spark.read.text(out).collect()) == ["0.0", "7.25"]


def test_forecast_has_24_hours_per_zone(spark, sf001):
    got = rides.ride_zone_demand_forecast(spark, sf001)
    assert got.groupBy("pickup_zone").count().where("count != 24").count() == 0
    assert got.where("forecast_rides < 0").count() == 0
    assert got.select(F.to_date("hour")).distinct().count() == 1
