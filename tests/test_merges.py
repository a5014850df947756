"""In-place merges: the merged table equals the batch job over all input,
re-applying a batch changes nothing, and late or older changes behave."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from rowflow.plans import corpus, merges, rides
from rowflow.sources.literal import literal_table
from tests.conftest import assert_same, rows_of


def test_word_counts_merge_equals_batch_count(spark, sf001, tmp_path):
    table = str(tmp_path / "wc")
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    assert merges.merge_word_counts(spark, table, lines.where("line_no <= 1000"), "old", buckets=8)
    before = sorted(p.name for p in (tmp_path / "wc" / "data").iterdir())
    assert merges.merge_word_counts(spark, table, lines.where("line_no > 1000"), "new", buckets=8)
    assert not merges.merge_word_counts(spark, table, lines.where("line_no > 1000"), "new", buckets=8)
    assert sorted(p.name for p in (tmp_path / "wc" / "data").iterdir()) == before
    got = merges.read_word_counts(spark, table)
    assert_same(got, sf001, "SELECT word, n FROM (" + corpus.WORD_COUNT_SQL + ")")


def test_zone_day_merge_equals_batch_job(spark, sf001, tmp_path):
    table = str(tmp_path / "zd")
    lines = spark.read.parquet(f"{sf001}/ride_lines.parquet")
    cut = F.lit(dt.datetime(2026, 1, 1))
    merges.merge_ride_lines(spark, table, lines.where(F.col("arrived_at") < cut), "1")
    first_days = {p.name: sorted(q.name for q in p.iterdir()) for p in (tmp_path / "zd" / "data").iterdir()}
    merges.merge_ride_lines(spark, table, lines.where(F.col("arrived_at") >= cut), "2")
    assert not merges.merge_ride_lines(spark, table, lines.where(F.col("arrived_at") >= cut), "2")
    assert_same(merges.read_zone_days(spark, table), sf001, rides.RIDE_REVENUE_PER_ZONE_DAY_SQL)
    touched = spark.read.parquet(f"{sf001}/ride_lines.parquet").where(F.col("arrived_at") >= cut)
    touched_days = {str(r[0]) for r in rides.valid_rides(rides.parse_ride_lines(touched)).select(F.to_date("pickup_at")).distinct().collect()}
    for name, files in first_days.items():
        day = name.split("=", 1)[1]
        if day not in touched_days:
            assert sorted(q.name for q in (tmp_path / "zd" / "data" / name).iterdir()) == files


def test_plant_catalog_upsert_matches_oracle(spark, sf001, odd, tmp_path):
    for i, tables in enumerate([sf001, odd]):
        got = merges.plant_catalog_upsert(spark, tables, str(tmp_path / f"cat{i}"))
        assert_same(got, tables, merges.PLANT_CATALOG_UPSERT_SQL)


def test_catalog_ignores_older_and_repeated_changes(spark, tmp_path):
    table = str(tmp_path / "cat")
    t = dt.datetime
    plants = literal_table(
        spark, [(1, "🍅", "Tomato", "annual", t(2025, 1, 1)), (2, "🥕", "Carrot", "biennial", t(2025, 1, 1))],
        "plant_id long, icon string, name string, duration string, listed_at timestamp_ntz",
    )
    schema = "change_id long, plant_id long, op string, icon string, name string, duration string, changed_at timestamp_ntz"
    newer = literal_table(spark, [(10, 1, "UPSERT", "🍅", "Tomato 'Red'", "annual", t(2025, 6, 1)),
                                  (11, 2, "delete", None, None, None, t(2025, 6, 1)),
                                  (12, 3, "upsert", "🥔", "Potato", None, t(2025, 6, 1))], schema)
    older = literal_table(spark, [(5, 1, "upsert", "🍅", "Tomato 'Old'", "annual", t(2025, 5, 1)),
                                  (6, 2, "upsert", "🥕", "Carrot 'Back'", "biennial", t(2025, 5, 1)),
                                  (12, 3, "upsert", "🥔", "Potato", None, t(2025, 6, 1))], schema)
    merges.create_catalog(spark, table, plants, buckets=4)
    merges.merge_plant_changes(spark, table, newer, "a", buckets=4)
    merges.merge_plant_changes(spark, table, older, "b", buckets=4)
    assert rows_of(merges.read_catalog(spark, table)) == [(1, "🍅", "Tomato 'Red'", "annual"), (3, "🥔", "Potato", None)]


@pytest.mark.parametrize("fail_in", ["overwrite_partitions", "mark_applied"])
def test_merge_survives_a_stop_between_steps(spark, sf001, tmp_path, monkeypatch, fail_in):
    from rowflow.operators import merge

    table = str(tmp_path / "wc")
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    merges.merge_word_counts(spark, table, lines.where("line_no <= 1000"), "old", buckets=8)
    real = getattr(merge, fail_in)

    def stop_once(*args, **kwargs):
        # A stop between two steps of the merge, as when the driver is lost.
        monkeypatch.setattr(merge, fail_in, real)
        raise RuntimeError("job stopped")

    monkeypatch.setattr(merge, fail_in, stop_once)
    with pytest.raises(RuntimeError):
        merges.merge_word_counts(spark, table, lines.where("line_no > 1000"), "new", buckets=8)
    assert merges.merge_word_counts(spark, table, lines.where("line_no > 1000"), "new", buckets=8)
    assert_same(merges.read_word_counts(spark, table), sf001, merges.WORD_COUNT_TABLE_SQL)


def test_stopped_batch_with_a_number_for_a_name_is_finished(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/ride_lines.parquet").where("line_id % 20 = 0")
    whole, table = str(tmp_path / "whole"), str(tmp_path / "stopped")
    merges.merge_ride_lines(spark, whole, lines, "07")
    # A run that stops right after it remembered the lines of its batch leaves just these.
    import shutil
    shutil.copytree(f"{whole}/seen", f"{table}/seen")
    merges.merge_ride_lines(spark, table, lines, "07")
    assert rows_of(merges.read_zone_days(spark, table)) == rows_of(merges.read_zone_days(spark, whole)) != []
