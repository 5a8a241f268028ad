"""Conversations with texts that are too large for the JSON parser."""

from __future__ import annotations

import hashlib
import time

import pytest
from pyspark.sql import functions as F

from tabsift.llm import chats

SIZE = 20_000_100


def test_a_very_long_turn_is_formatted_and_read_back(spark):
    # Made-up turns.
    rows = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "a")], "conv_id long, turn long, role string, text string")
    rows = rows.withColumn("text", F.when(F.col("turn") == 1, F.repeat("text", F.lit(SIZE))).otherwise(F.col("text")))
    found = chats.format_conversations(rows).first()
    assert (found.n_turns, found.loss_chars) == (2, SIZE)
    assert found.loss_sha256 == hashlib.sha256(b"a" * SIZE).hexdigest()


def test_json_that_is_too_large_is_an_error(spark):
    record = F.concat(F.lit('{"prompt":"q","completion":"'), F.repeat(F.lit("a"), F.lit(SIZE)), F.lit('"}'))
    turns = chats.canonical_turns(spark.range(1).select(record.alias("record")))
    with pytest.raises(Exception, match="cannot be parsed as JSON"):
        turns.select(F.size("turns")).collect()


def test_typed_layouts_lead_to_the_same_turns(spark):
    # Made-up turns.
    texts = spark.sql("select 'q' as q, 'a' as a")
    records = [
        "struct(array(struct('user' as role, q as content), struct('assistant' as role, a as content)) as messages)",
        "struct(array(struct('human' as `from`, q as value), struct('gpt' as `from`, a as value)) as conversations)",
        "struct(q as instruction, a as output)", "struct(q as instruction, '' as input, a as output)",
        "struct(q as prompt, a as completion)",
    ]
    for record in records:
        turns = chats.canonical_turns(texts.select(F.expr(record).alias("record"))).first().turns
        assert [tuple(t) for t in turns] == [("user", "q"), ("assistant", "a")]
    assert chats.canonical_turns(texts.select(F.struct("q").alias("record"))).first().turns is None


def test_very_many_turns_are_formatted_in_little_time(spark):
    # Made-up turns.
    def seconds(n):
        rows = spark.range(n).selectExpr(
            "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('é\\\\ <| ', id) as text"
        )
        begun = time.monotonic()
        found = chats.format_conversations(rows).first()
        texts = "".join(f"é\\ <| {k}" for k in range(1, n, 2))
        assert (found.n_turns, found.loss_sha256) == (n, hashlib.sha256(texts.encode()).hexdigest())
        return time.monotonic() - begun

    seconds(100)
    assert seconds(32_000) < 30


def test_odd_conversations(spark):
    """No rows give no rows; null roles and texts are empty; other columns don't matter."""
    kind = "conv_id long, turn long, role string, text string, turns string, formatted string"
    assert chats.format_conversations(spark.createDataFrame([], kind)).count() == 0
    rows = [(None, None, None, None, "x", "y"), (1, 0, "assistant", "", "x", "y"), (1, 0, "assistant", "", "x", "y")]
    found = {r.conv_id: r for r in chats.format_conversations(spark.createDataFrame(rows, kind)).collect()}
    assert found[None].n_turns == 1 and found[None].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()
    assert found[1].n_turns == 2 and found[1].loss_chars == 0
