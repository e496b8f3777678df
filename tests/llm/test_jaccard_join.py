"""Groups of similar documents against comparing all pairs."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortforge.llm import jaccard_join
from cohortforge.llm.jaccard_join import adaptive_prefix, overlaps, similar_document_groups
from tests.llm.made_up import documents, odd_texts, prose
from tests.llm.test_dedup import plain_groups

SETS = st.lists(st.sets(st.integers(0, 40), min_size=1, max_size=25), min_size=1, max_size=6)


@given(SETS, SETS)
def test_overlaps_equal_set_intersections(left, right):
    arrays = [[np.array(sorted(s)) for s in sets] for sets in (left, right)]
    assert overlaps(*arrays).tolist() == [[len(a & b) for b in right] for a in left]


@given(st.sets(st.integers(0, 60), min_size=1), st.sets(st.integers(0, 60), min_size=1), st.lists(st.floats(1, 50), min_size=16, max_size=16))
def test_similar_sets_share_enough_of_their_prefixes(a, b, others):
    """Whatever the estimated frequencies are."""
    if 100 * len(a & b) >= 80 * len(a | b):
        (x, need_x), (y, need_y) = (adaptive_prefix(np.array(sorted(s), np.uint64), np.array(others), 80) for s in (a, b))
        assert len(np.intersect1d(x, y)) >= min(need_x, need_y)


def near_copies(count: int) -> list[str]:
    """Copies of one text with random edits, some beyond the threshold."""
    rng, base = random.Random(3), prose(77, 150)
    copies = []
    for _ in range(count):
        words = list(base)
        for k in rng.sample(range(150), rng.randint(0, 8)):
            words[k] = f"w{rng.randint(0, 5)}"
        copies.append(" ".join(words))
    return copies


@pytest.mark.parametrize("limits", [{}, {"LONG_LIST": 3, "COMMON": 4, "COUNTERS": 64}, {"BLOCK_SHINGLES": 2_000, "COLUMNS": 50, "PARTNERS": 3, "HUB_ROUNDS": 1, "LONG_LIST": 1, "BROADCAST_IDS": 5}])
def test_groups_equal_all_pairs(spark, monkeypatch, limits):
    """Also when a group is compared in many small tasks, and most pairs are left to the last round."""
    for name, value in limits.items():
        monkeypatch.setattr(jaccard_join, name, value)
    chain = prose(5, 200)
    docs = documents(spark, odd_texts() + near_copies(80) + [" ".join(["new"] * k + chain[3 * k :]) for k in range(12)])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_document_groups(docs).collect()}
    assert found == {i: g[:2] for i, g in plain_groups({r.doc_id: r.text for r in docs.collect()}, 80).items()}


def test_rows_without_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (3, "A b c"), (3, "A b c"), (None, "alone")], "doc_id long, text string")
    found = sorted(map(tuple, similar_document_groups(docs).collect()), key=str)
    assert found == [(3, 1, 3), (3, 1, 3), (4, 1, 3), (None, 1, 3), (None, 1, None)]
    assert similar_document_groups(docs.limit(0)).count() == 0
