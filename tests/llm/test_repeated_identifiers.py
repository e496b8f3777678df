from cohortforge.llm.tool_calls import linked_tool_calls


def linked(spark, calls, results):
    """Calls and results are made up for the tests."""
    tools = spark.createDataFrame([("add", "a", "string", True)], "tool string, parameter string, type string, required boolean")
    calls = [(c, t, i, "add", f'{{"a":"{a}"}}') for c, t, i, a in calls]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string")
    part = lambda line, key: line and line.split(f'"{key}":"')[1].split('"')[0]
    rows = linked_tool_calls(calls, results, tools).collect()
    return sorted(((r.conv_id, r.turn, r.step, r.problem, part(r.exchange, "a"), part(r.exchange, "result")) for r in rows), key=str)


def test_identifier_reused_in_every_turn_keeps_all_exchanges(spark):
    calls = [(1, 2 * k, "call_0", f"x{k}") for k in range(40)] + [(1, 6, "call_0", "x3")]
    results = [(1, 2 * k + 1, "call_0", f"y{k}") for k in range(40) if k != 5] + [(1, 7, "call_0", "y3")]
    expected = [(1, 2 * k, 0, None, f"x{k}", f"y{k}") if k != 5 else (1, 10, 0, "no result", None, None) for k in range(40)]
    assert linked(spark, calls, results) == sorted(expected, key=str)


def test_use_of_a_reused_identifier_means_the_latest_call_before(spark):
    calls = [(1, 1, "c", "x"), (1, 3, "c", "result:c"), (1, 5, "c", "result:c")]
    rows = linked(spark, calls, [(1, t, "c", f"y{t}") for t in (2, 4, 6)])
    assert [(r[1], r[2], r[3], r[5]) for r in rows] == [(1, 0, None, "y2"), (3, 1, None, "y4"), (5, 2, None, "y6")]


def test_calls_and_results_that_cannot_be_told_apart_keep_their_rows(spark):
    calls = [(1, 1, "c", "x"), (1, 1, "c", "z"), (2, 1, "c", "x"), (3, None, "c", "x")]
    results = [(1, 2, "c", "y"), (1, 2, "c", "w"), (2, 2, "c", "y"), (2, 3, "c", "w"), (3, 2, "c", "y"), (4, 1, "c", "y"), (4, 2, "c", "y")]
    again = "repeated identifier"
    assert [r[:2] + r[3:] for r in linked(spark, calls, results)] == [
        (1, 1, again, None, None),
        (1, 1, again, None, None),
        (1, 2, again, None, None),
        (2, 1, None, "x", "y"),
        (2, 3, again, None, None),
        (3, None, None, "x", "y"),
        (4, 1, "no call", None, None),
        (4, 2, "no call", None, None),
    ]
