"""Garden jobs (harvest log, plant catalog and change feed)."""

from __future__ import annotations

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rowflow.plans import garden
from rowflow.sources.literal import literal_table
from tests.conftest import assert_same, rows_of, sql_rows

# A failing Spark job surfaces as either exception type, depending on where it stops.
JOB_FAILED = (PySparkException, Py4JJavaError)

ORACLE_JOBS = [
    (garden.produce_count_global, garden.PRODUCE_COUNT_GLOBAL_SQL),
    (garden.produce_count_per_season, garden.PRODUCE_COUNT_PER_SEASON_SQL),
    (garden.produce_count_per_element, garden.PRODUCE_COUNT_PER_ELEMENT_SQL),
    (garden.harvest_count_per_plant, garden.HARVEST_COUNT_PER_PLANT_SQL),
    (garden.quantity_sum_global, garden.QUANTITY_SUM_GLOBAL_SQL),
    (garden.quantity_sum_per_produce, garden.QUANTITY_SUM_PER_PRODUCE_SQL),
    (garden.quantity_mean_global, garden.QUANTITY_MEAN_GLOBAL_SQL),
    (garden.quantity_min_global, garden.QUANTITY_MIN_GLOBAL_SQL),
    (garden.combine_user_function_per_key, garden.COMBINE_USER_FUNCTION_PER_KEY_SQL),
    (garden.harvest_dedupe, garden.HARVEST_DEDUPE_SQL),
    (garden.harvest_late_records, garden.HARVEST_LATE_RECORDS_SQL),
    (garden.harvest_weekly_per_plant, garden.HARVEST_WEEKLY_PER_PLANT_SQL),
    (garden.harvest_per_season_normalized, garden.HARVEST_PER_SEASON_NORMALIZED_SQL),
    (garden.harvest_per_duration, garden.HARVEST_PER_DURATION_SQL),
    (garden.harvest_enriched, garden.HARVEST_ENRICHED_SQL),
    (garden.plants_filter_param, garden.PLANTS_FILTER_PARAM_SQL),
    (garden.plants_filter_singleton, garden.PLANTS_FILTER_PARAM_SQL),
    (garden.plants_filter_membership, garden.PLANTS_FILTER_MEMBERSHIP_SQL),
    (garden.plants_filter_lookup_default, garden.PLANTS_FILTER_LOOKUP_DEFAULT_SQL),
    (garden.plants_count_by_initial, garden.PLANTS_COUNT_BY_INITIAL_SQL),
    (garden.plant_changes_dedupe, garden.PLANT_CHANGES_DEDUPE_SQL),
    (garden.plant_catalog_as_of, garden.PLANT_CATALOG_AS_OF_SQL),
    (garden.plant_record_compare, garden.PLANT_RECORD_COMPARE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_JOBS, ids=[j.__name__ for j, _ in ORACLE_JOBS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_oracle(spark, job, sql, which, request):
    tables = request.getfixturevalue("sf001" if which == "sf0.01" else "odd")
    assert_same(job(spark, tables), tables, sql)


def test_strict_lookup_fails_on_dirty_duration(spark, sf001):
    with pytest.raises(JOB_FAILED) as err:
        garden.plants_filter_lookup_strict(spark, sf001).collect()
    assert "no flag for value" in str(err.value)


@pytest.mark.parametrize("rows", [[], ["perennial", "annual"]])
def test_singleton_side_must_have_one_row(spark, sf001, rows):
    side = literal_table(spark, rows, "duration string")
    with pytest.raises(JOB_FAILED):
        garden.plants_filter_singleton(spark, sf001, side).collect()


def test_record_render_parses_back(spark, odd):
    got = garden.plant_record_render(spark, odd).collect()
    expect = {r[0]: r[1:] for r in sql_rows(odd, "SELECT plant_id, icon, name, duration FROM plants")}
    assert len(got) == len(expect)
    for r in got:
        parsed = json.loads(r["rendered"])
        assert tuple(parsed.get(k) for k in ("icon", "name", "duration")) == expect[r["plant_id"]]


def test_user_function_map_filter_matches_python(spark, odd):
    got = rows_of(garden.user_function_map_filter(spark, odd))
    expect = sorted(
        ((pid, name.upper()) for pid, name, d in sql_rows(odd, "SELECT plant_id, name, duration FROM plants")
         if d == "perennial"),
        key=repr,
    )
    assert got == expect


def test_prefixed_log_lines(spark, sf001):
    got = garden.prefixed_log_lines(spark, sf001, prefix="Plant: ").collect()
    assert all(r["line"].startswith("Plant: {") for r in got)


def test_even_quantities_doubled_with_taps(spark, odd):
    from rowflow.sources.literal import int_range

    doubled, (first, second) = garden.keep_even_and_double(int_range(spark, 1, 10, inclusive=True), "value")
    assert sorted(r["doubled"] for r in doubled.collect()) == [4, 8, 12, 16, 20]
    assert first.get["rows"] == 5 and first.get["sum"] == 30
    assert second.get["rows"] == 5 and second.get["max"] == 20
    assert_same(garden.even_quantities_doubled(spark, odd), odd, garden.EVEN_QUANTITIES_DOUBLED_SQL)
