"""Tool-call linking on made-up conversations."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tripstar.llm import chat


@pytest.fixture(scope="module")
def linked(spark):
    # Made up for the test: calls with and without results, in a chain, on a cycle, repeated and malformed.
    calls = [
        (1, "a", 5, "search", '{"limit": 3, "query": "x"}', ["b"]),
        (1, "b", 9, "search", '{"query": "y"}', []),
        (1, "b", 9, "search", '{"query": "y"}', []),
        (1, "c", 1, "search", '{"query": 7, "deep": true}', ["a", "gone"]),
        (1, "d", 2, "search", "not json", None),
        (2, "a", 1, "search", '{"query": "z"}', ["b"]),
        (2, "b", 2, "search", '{"query": "z"}', ["a"]),
        (3, "a", 1, "dance", "{}", []),
        (4, "a", 1, "search", '{"query": "1"}', []),
        (4, "a", 1, "search", '{"query": "2"}', []),
        (None, None, None, None, None, None),
    ]
    results = [(1, "a", "found"), (1, "b", None), (1, "c", "r"), (5, "z", "lost"), (4, "a", "r"), (None, "a", "r")]
    schemas = [("search", "query", "string", True), ("search", "limit", "integer", False)]
    rows = chat.link_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn int, tool string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame(schemas, "tool string, parameter string, type string, required boolean"),
    ).collect()
    return rows


def test_status_and_order(linked):
    found = {(r.conv_id, r.call_id): r for r in linked if r.conv_id in (1, 2, 3, 5)}
    assert {k: r.status for k, r in found.items()} == {
        (1, "a"): "ok", (1, "b"): "ok", (1, "c"): "bad arguments", (1, "d"): "bad arguments",
        (2, "a"): "cycle", (2, "b"): "cycle", (3, "a"): "bad arguments", (5, "z"): "no call",
    }
    assert [found[1, c].level for c in "bac"] == [0, 1, 2]
    assert found[1, "c"].faults == ["deep unknown", "query not string"]
    assert found[1, "d"].faults == ["not an object"] and found[3, "a"].faults == ["unknown tool"]
    assert [r.status for r in linked if r.conv_id == 4] == ["repeated id"] * 2
    assert sum(r.conv_id is None for r in linked) == 2


def test_json_is_canonical(linked):
    row = next(r for r in linked if (r.conv_id, r.call_id) == (1, "a"))
    want = {"arguments": {"limit": 3, "query": "x"}, "id": "a", "result": "found", "tool": "search"}
    assert row.json == json.dumps(want, separators=(",", ":"), sort_keys=True)


def _levels(needs):
    """Level of every call that is on no cycle and needs none that is, by plain recursion."""
    known = {}
    for _ in needs:
        for call, wanted in needs.items():
            wanted = [w for w in wanted if w in needs]
            if all(w in known for w in wanted):
                known[call] = 1 + max((known[w] for w in wanted), default=-1)
    return known


def test_levels_of_long_chains_and_mixed_graphs(spark):
    draw = random.Random(3)
    chats = {1: {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(200)}}
    for conv in range(2, 40):  # made-up graphs; some needs lead forward and so may close a cycle
        n = draw.randint(1, 14)
        chats[conv] = {f"c{i}": [f"c{draw.randrange(max(i, 1) if draw.random() < 0.95 else n + 1)}" for _ in range(draw.choice((0, 1, 1, 1, 2, 3)))] for i in range(n)}
    rows = [(conv, call, needs) for conv, calls in chats.items() for call, needs in calls.items()]
    got = chat.call_levels(spark.createDataFrame(rows, "conv_id long, call_id string, needs array<string>")).collect()
    want = {(conv, call): level for conv, calls in chats.items() for call, level in _levels(calls).items()}
    assert len(got) == len(want) and {(r.conv_id, r.call_id): r.level for r in got} == want
    assert want[1, "c199"] == 199 and len(want) < len(rows)


def test_messages_are_carried_along_and_tables_may_be_empty(spark):
    calls = spark.createDataFrame([], "conv_id long, call_id string, turn int, tool string, arguments string, needs array<string>, level string, json int")
    results = spark.createDataFrame([], "conv_id long, call_id string, content string, status string")
    schemas = spark.createDataFrame([], "tool string, parameter string, type string, required boolean")
    turns = [(1, 0, "system", "Be \"brief\""), (1, 0, "system", "Be \"brief\""), (1, 1, None, None), (None, None, None, None)]  # made up
    messages = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("status", F.lit("x"))
    got = chat.format_chats(calls, results, schemas, messages)
    assert sorted((r.conv_id or 0, r.turn or 0, r.status, r.json) for r in got.collect()) == [
        (0, 0, "message", "{}"), (1, 0, "message", '{"role":"system","text":"Be \\"brief\\""}'), (1, 1, "message", "{}"),
    ]
    assert chat.format_chats(calls, results, schemas, messages.limit(0)).isEmpty()
