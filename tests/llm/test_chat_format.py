"""Formatted conversations read back exactly and mark only what the assistant said."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rowflow.llm.chat_format import ChatTemplate, format_conversations, formatted_text
from rowflow.sources.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string, segments string, turns int"


def _read_back(rows, template=ChatTemplate()):
    got = format_conversations(rows, template).select("conv_id", formatted_text("segments").alias("text"), template.learned(F.col("segments")).alias("learned"))
    return {r.conv_id: r for r in got.withColumn("turns", template.turns(F.col("text"))).collect()}


def _expected(rows: list) -> dict:
    found = {}
    for conv, turn, role, text in rows:
        found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [(role, text) for *_, role, text in sorted(turns)] for conv, turns in found.items()}


def _check(got: dict, expected: dict) -> None:
    assert set(got) == set(expected)
    for conv, turns in expected.items():
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].learned == "".join(text for role, text in turns if role == "assistant")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_conversations_read_back(spark, which, request):
    table = read_table(spark, request.getfixturevalue(which), "conversations")
    _check(_read_back(table), _expected([tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]))


def test_texts_made_of_control_strings_read_back(spark):
    template = ChatTemplate()
    rng = random.Random(5)
    # Made up for the test: texts and roles put together from whole, cut and escaped control strings.
    parts = [*template.controls, *[m[1:] for m in template.controls], *[m[:-1] for m in template.controls], "<", "[", "\\", "\\\\", "$1", "\n", "é", ""]
    text = lambda: "".join(rng.choices(parts, k=rng.randrange(6)))
    rows = [(conv, turn, rng.choice(["user", "assistant", "assistant", text()]), text(), "", 0) for conv in range(60) for turn in range(8)]
    got = _read_back(spark.createDataFrame(rows, SCHEMA))
    _check(got, _expected([r[:4] for r in rows]))
    for conv in got.values():
        assert not any(mark in conv.text for mark in template.reserved)


def test_neighbours_of_one_role_share_a_block(spark):
    rows = [(1, 2, "user", "b", "", 0), (1, 1, "user", "a", "", 0), (1, 3, "assistant", "c", "", 0), (None, None, None, None, "", 0)]
    got = _read_back(spark.createDataFrame(rows, SCHEMA))
    assert got[1].text == "<|turn|>user<|says|>a<|again|>b<|end|><|turn|>assistant<|says|>c<|end|>"
    assert got[None].text == "<|turn|><|says|><|end|>" and got[None].learned == ""
    assert _read_back(spark.createDataFrame([], SCHEMA)) == {}


def test_a_very_long_conversation(spark):
    rows = spark.range(3_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"), F.repeat(F.lit("word </s> "), 100).alias("text"))
    got = _read_back(rows)[1]
    assert len(got.turns) == 3_000 and got.learned == "word </s> " * 100 * 2_000


def test_control_strings_that_could_be_confused_are_refused():
    for marks in ({"end": "end"}, {"end": "<a<b>"}, {"end": "<|turn"}, {"begin": "<|end|>x"}, {"says": "<\\>"}):
        with pytest.raises(ValueError):
            ChatTemplate(**marks)
