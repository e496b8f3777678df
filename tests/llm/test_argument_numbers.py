import json

from cohortforge.llm.tool_calls import linked_tool_calls


def test_equal_numbers_are_judged_and_written_alike(spark):
    """Calls are made up for the test."""
    numbers = {"5.0": "5", "100": "100", "1e2": "100", "2.50": None, "-7.000": "-7", "0": "0", '"1.0"': None}
    tools = spark.createDataFrame([("set", "n", "integer", True), ("set", "s", "string", False)], "tool string, parameter string, type string, required boolean")
    text = r'x 1.50 \" 2.0 \\'
    rows = [(1, k, f"c{k}", "set", f'{{"s": "{text}", "n": {n}}}') for k, n in enumerate(numbers)]
    calls = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, k, f"c{k}", "ok") for k in range(len(numbers))], "conv_id long, turn long, call_id string, content string")
    found = linked_tool_calls(calls, results, tools).orderBy("turn").collect()
    assert [r.problem for r in found] == [None if n else "wrong type" for n in numbers.values()]
    for row, n in zip(found, numbers.values()):
        if n:
            assert row.exchange.startswith(f'{{"arguments":{{"n":{n},"s":') and json.loads(row.exchange)["arguments"]["s"] == json.loads(f'"{text}"')
