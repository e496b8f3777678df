import re
from collections import Counter
from zlib import crc32

import numpy as np

from cohortforge.llm import licences, permutation_index
from cohortforge.llm.quality import accepted_documents, judged_documents, trusted_ids
from cohortforge.llm.sharding import sharded_documents
from cohortforge.llm.tool_calls import linked_tool_calls
from tests.llm.made_up import documents, odd_texts, prose


def plain_counts(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = len({k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)})
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed


def test_quality_counts_equal_plain_ones(spark):
    docs = documents(spark, odd_texts() + ["a b\na b\n a b\n\n\n#x|<y>"])
    rows = judged_documents(docs, docs.where("false").select("doc_id")).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r[0]: tuple(r)[1:7] for r in rows} == {i: plain_counts(t) for i, t in texts.items()}
    assert all(r.kept != r.base_failed and r.log_ratio == 0 for r in rows)  # nothing is trusted, so only the rules decide


def test_held_out_junk_is_rejected_and_prose_kept(spark):
    """Trusted are some of the prose documents; the others, and all junk, are new to the model."""
    texts = [" ".join(prose(k, 120)) for k in range(60)] + [" ".join(w + "$%&" for w in prose(k, 120)) for k in range(100, 115)]
    docs = documents(spark, texts)
    trusted = docs.where("label < 30").select("doc_id")
    assert {r.label for r in accepted_documents(docs, trusted).collect()} == set(range(60))
    assert accepted_documents(docs, trusted).columns == docs.columns
    assert judged_documents(documents(spark, []), trusted).count() == 0


def test_trusted_are_good_and_harmless(spark):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, None, 0)], "doc_id long, quality int, toxic int")
    assert [r[0] for r in trusted_ids(labels).collect()] == [1]


def test_shards_have_equal_bytes_and_keep_copies_together(spark):
    texts = [" ".join(prose(k % 900, 10 + k % 900 % 40)) for k in range(1_000)] + ["heavy copy " * 9] * 500 + [None, "", ""]
    docs = documents(spark, texts)
    rows = sharded_documents(docs, 7).toPandas()
    known = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all(size == len(known[i]) + 16 and crc == crc32(known[i]) for i, size, crc in zip(rows.doc_id, rows["size"], rows.text_crc32))
    sums = rows.groupby("shard")["size"].sum()
    assert list(sums.index) == list(range(7)) and sums.max() < 1.05 * sums.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    light = rows[rows.text_crc32 != crc32(b"heavy copy " * 9)]
    assert (light.groupby("text_crc32").shard.nunique() == 1).all()
    assert sharded_documents(documents(spark, []), 7).count() == 0


def test_fewer_documents_than_shards(spark):
    assert sharded_documents(documents(spark, ["a", None, "b"]), 40).count() == 3


def test_licences_match_entire_texts_only(spark):
    notice = "LICENSED under the apache licence -- version 2.0"
    full = "MIT License\n\nCopyright (c) 2020 Made Up\n\n" + licences.KNOWN_LICENCES[0][1]
    texts = [notice, f"Some text.\n{notice}\nMore text.", f"It says: {notice}", full, None, "", "(c) 2001 Nobody"]
    known = licences.known_digests(spark, licences.KNOWN_LICENCES)
    rows = licences.licensed_documents(documents(spark, texts), known).orderBy("doc_id").collect()
    found = [(r.licenses, r.whole_text) for r in rows]
    assert found == [(["Apache-2.0"], True), (["Apache-2.0"], False), ([], False), (["MIT"], True), ([], False), ([], False), ([], False)]
    assert licences.licensed_documents(documents(spark, []), known).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int, score string")


def test_neighbours_equal_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(k, rng.normal(size=8).astype(np.float32).tolist(), 1, "s") for k in range(300)]
    rows += [(300 + k, rows[k][1], 1, "s") for k in range(40)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    table = vectors(spark, rows + [(1_000 + 20 * k, v, 1, "s") for k, v in enumerate(odd)])
    found = {}
    for r in permutation_index.nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, round(r.score, 9)))
    values = {i: np.array(v, float) for i, v, _, _ in rows}
    for query in range(0, 340, 20):
        best = sorted((-round(float(values[query] @ v), 9), i) for i, v in values.items() if i != query)[:20]
        assert found.pop(query) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert not found
    assert permutation_index.nearest_neighbours(vectors(spark, []), vectors(spark, [])).count() == 0


def test_index_recall_when_only_a_share_is_ranked(monkeypatch):
    monkeypatch.setattr(permutation_index, "LEAST_RERANKED", 0)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(10, 32))
    data = centres[rng.integers(0, 10, 6_000)] + rng.normal(size=(6_000, 32))
    data /= np.linalg.norm(data, axis=1)[:, None]
    ids, queries = np.arange(6_000), np.arange(0, 6_000, 100)
    found = permutation_index.nearest(queries, data[queries], ids, data, data[-128:], 20, permutation_index.RERANKED)
    exact = permutation_index.nearest(queries, data[queries], ids, data, data[-128:], 20, 1.0)
    assert np.mean([len(set(a) & set(b)) / 20 for (a, _), (b, _) in zip(found, exact)]) >= 0.9


def test_tool_calls_are_linked_checked_and_ordered(spark):
    """The calls and results are made up for the test."""
    tools = spark.createDataFrame([("add", "a", "number", True), ("add", "b", "string", False)], "tool string, parameter string, type string, required boolean")
    calls = [
        (1, 5, "late", "add", '{"b": "result:first", "a": 2}'),
        (1, 1, "first", "add", '{ "a" : 1.5 }'),
        (1, 1, "first", "add", '{ "a" : 1.5 }'),
        (1, 2, "typed", "add", '{"a": "1"}'),
        (1, 2, "extra", "add", '{"a": 1, "z": 1}'),
        (1, 2, "short", "add", "{}"),
        (1, 2, "broken", "add", "{"),
        (1, 2, "null", "add", None),
        (1, 2, "foreign", "sub", "{}"),
        (1, 2, "ring", "add", '{"a": 1, "b": "result:ring"}'),
        (1, 2, "open", "add", '{"a": 1}'),
        (2, 2, None, "add", '{"a": 1}'),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string")
    results = [(1, 9, c, 'say "é"\n') for c in ("late", "first", "typed", "extra", "short", "broken", "null", "foreign", "ring", "orphan")]
    results = spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string")
    found = {r.call_id: (r.step, r.problem, r.exchange) for r in linked_tool_calls(calls, results, tools).collect()}
    assert found.pop("first") == (0, None, '{"arguments":{"a":1.5},"id":"first","name":"add","result":"say \\"é\\"\\n"}')
    assert found.pop("late") == (1, None, '{"arguments":{"a":2,"b":"result:first"},"id":"late","name":"add","result":"say \\"é\\"\\n"}')
    assert {k: v[1] for k, v in found.items()} == {
        "typed": "wrong type",
        "extra": "unknown parameter",
        "short": "missing parameter",
        "broken": "arguments are no JSON object",
        "null": "arguments are no JSON object",
        "foreign": "unknown tool",
        "ring": "circular use",
        "open": "no result",
        "orphan": "no call",
        None: "no identifier",
    }
    assert linked_tool_calls(calls.where("false"), results.where("false"), tools).count() == 0
