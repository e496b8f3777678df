"""Ranked search against scoring every document in plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from cohortforge.llm import ranked_search
from cohortforge.llm.ranked_search import RangeMaxima, ranked_documents
from tests.llm.made_up import documents, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, results=10):
    counts = {i: Counter(own) for i, t in docs if (own := plain_terms(t))}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for i, c in counts.items():
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in plain_terms(text) if t in c
            )
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:results], 1)]
    return sorted(rows)


def test_range_maxima_equal_slices():
    values = np.random.default_rng(1).integers(0, 9, 50)
    maxima = RangeMaxima(values, 50)
    low, high = np.array([(a, b) for a in range(50) for b in range(a + 1, 51)]).T
    assert maxima.places(low, high).tolist() == [a + int(np.argmax(values[a:b])) for a, b in zip(low, high)]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_DOCUMENTS": 7, "SHORT": 1, "AT_ONCE": 2}, {"GROUP_TERMS": 20, "SHORT": 3}])
def test_search_equals_scoring_every_document(spark, monkeypatch, limits):
    """Also with small blocks, intervals and groups of queries. Many texts are equal, so many scores are."""
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    texts = odd_texts() + [" ".join(prose(k % 40, 5 + k % 60)) for k in range(150)] + ["MI-ru, É é 7x7 漢字"] * 15
    docs = documents(spark, texts)
    asked = [(k, " ".join(prose(k, 12))) for k in range(8)] + [(20, "mi mi RU"), (21, None), (22, " - "), (23, "é 漢字 7x7"), (24, "nowhere")]
    queries = spark.createDataFrame([(*q, 1) for q in asked], "item_id long, text string, score int")
    found = sorted(map(tuple, ranked_documents(docs, queries).collect()))
    assert found == plain_search([(r.doc_id, r.text) for r in docs.collect()], asked)


def test_rows_without_ids_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "one"), (5, "one"), (6, "three")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "one"), (1, "one"), (None, "one")], "item_id long, text string")
    found = ranked_documents(docs, queries).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(1, 1, 5), (1, 2, 5)]
    assert ranked_documents(docs.limit(0), queries).count() == ranked_documents(docs, queries.limit(0)).count() == 0
