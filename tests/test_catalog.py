"""The plant catalog over time, and the operators on versions behind it."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rowflow.operators.versions import as_of_join, validity_spans
from rowflow.plans import catalog, garden
from tests.conftest import assert_same, rows_of

ORACLE_JOBS = [
    (catalog.plant_catalog_history, catalog.PLANT_CATALOG_HISTORY_SQL),
    (catalog.harvest_enriched_as_of, catalog.HARVEST_ENRICHED_AS_OF_SQL),
    (catalog.plant_catalog_diff, catalog.PLANT_CATALOG_DIFF_SQL),
]
DAY = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("job,sql", ORACLE_JOBS, ids=[j.__name__ for j, _ in ORACLE_JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, job, sql, which, request):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("moment", [dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 3, 4, 5, 6), dt.datetime(2030, 1, 1)])
def test_history_gives_the_catalog_of_any_moment(spark, sf001, moment):
    history = catalog.plant_catalog_history(spark, sf001)
    assert rows_of(catalog.catalog_at(history, moment)) == rows_of(garden.plant_catalog_as_of(spark, sf001, moment))


def _random_rows(seed: int):
    rng = random.Random(seed)
    moment = lambda: rng.choice([None] + [DAY + dt.timedelta(hours=rng.randrange(200)) for _ in range(9)])
    versions = list({(rng.choice([1, 1, 1, 2, 3, None]), moment()): None for _ in range(60)})
    versions = [(k, t, f"v{i}") for i, (k, t) in enumerate(versions)]
    asked = [(i, rng.choice([1, 1, 2, 3, 4, None]), moment()) for i in range(300)]
    return versions, asked


@pytest.mark.parametrize("seed", [1, 2])
def test_as_of_join_equals_a_search_through_all_versions(spark, seed):
    versions, asked = _random_rows(seed)
    got = as_of_join(
        spark.createDataFrame(asked, "id int, key int, at timestamp_ntz"),
        spark.createDataFrame(versions, "key int, since timestamp_ntz, label string"), ["key"], "at", "since", into="held",
    )
    assert got.columns == ["id", "key", "at", "held"]
    first = dt.datetime.min
    for row in got.collect():
        begun = [(t or first, v) for k, t, v in versions if None not in (k, row.key, row.at) and k == row.key and (t or first) <= row.at]
        assert (row.held and row.held.label) == (max(begun)[1] if begun else None), row
    assert got.count() == len(asked)


def test_spans_end_where_the_next_version_begins(spark):
    versions, _ = _random_rows(3)
    got = validity_spans(spark.createDataFrame(versions, "key int, since timestamp_ntz, label string"), ["key"], "since", "until")
    first = dt.datetime.min
    for row in got.collect():
        later = [t for k, t, _ in versions if k == row.key and (t or first) > (row.since or first)]
        assert row.until == (min(later) if later else None), row
    assert got.count() == len(versions)


def test_difference_of_a_catalog_with_itself_is_empty_and_with_nothing_is_whole(spark):
    one = spark.createDataFrame([(1, None, "Leek", "annual"), (2, "x", None, None)], "plant_id long, icon string, name string, duration string")
    assert catalog.catalog_difference(one, one).count() == 0
    none = one.limit(0)
    assert {r.op for r in catalog.catalog_difference(none, one).collect()} == {"upsert"}
    assert rows_of(catalog.catalog_difference(one, none)) == [(1, "delete", None, None, None), (2, "delete", None, None, None)]
