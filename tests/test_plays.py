"""Totals per speaker: against SQL over whole tables, and on a made-up play."""

from __future__ import annotations

import pytest

from rowflow.plans.plays import SPEAKER_WORD_TOTALS_SQL, speaker_word_totals, speeches
from tests.conftest import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    assert_same(speaker_word_totals(spark, tables), tables, SPEAKER_WORD_TOTALS_SQL)


@pytest.mark.parametrize("stretch", [10_000, 2])
def test_lines_belong_to_the_speaker_before_them(spark, stretch):
    play = ["﻿Before anyone speaks", " ANNA.\r", "one two", "", "Exit.", "A.", "ALL LEAVE.", "ÉVA.", "ANNA.", "three", "BOB."]
    rows = [(i, "play", 5 if i in (1, 2) else i + 4 * (i > 2), line) for i, line in enumerate(play)]
    rows += [(20, "prose", 1, "no names here"), (21, "play2", 1, "BOB."), (22, "play2", 9, "four")]
    lines = spark.createDataFrame(rows, "line_id long, path string, line_no long, value string").repartition(4)
    got = {tuple(r) for r in speeches(lines, stretch).collect()}
    assert got == {("play", "ANNA", 2, 7), ("play", "ÉVA", 1, 0), ("play", "BOB", 1, 0), ("play2", "BOB", 1, 1)}
    assert speeches(lines.limit(0)).count() == 0
