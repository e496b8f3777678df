from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cohortforge.llm import near_dedup, substring_dedup
from cohortforge.llm.components import connected_components
from cohortforge.llm.superminhash import signatures
from cohortforge.llm.words import mix
from tests.llm.made_up import documents, odd_texts, prose


def plain_shingles(text):
    words = [w.lower() for w in (text or "").encode().split()]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts, percent):
    """Smallest reachable id by comparing all pairs."""
    sets = {i: plain_shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


@pytest.mark.parametrize("block", [4_000_000, 500])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    """Also when families are cut into small blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    chain = prose(5, 200)
    texts = odd_texts() + [" ".join(["new"] * k + chain[3 * k :]) for k in range(8)]
    docs = documents(spark, texts)
    found = {r[0]: tuple(r)[1:] for r in near_dedup.near_duplicate_groups(docs, 85).collect()}
    assert found == plain_groups({r.doc_id: r.text for r in docs.collect()}, 85)


def plain_removals(texts, size=50):
    first, words = {}, {i: (t or "").encode().split() for i, t in texts.items()}
    windows = {i: [tuple(w[k : k + size]) for k in range(len(w) - size + 1)] for i, w in words.items()}
    for i in sorted(windows):
        for window in windows[i]:
            first.setdefault(window, i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k, w in enumerate(windows[i]) if first[w] < i for j in range(size)}
        left = [w for k, w in enumerate(own) if k not in gone]
        out[i] = (len(own), len(gone), sha256(b" ".join(left)).hexdigest())
    return out


@pytest.mark.parametrize("crowd", [200, 1])
def test_repeated_passages_equal_all_windows(spark, monkeypatch, crowd):
    """Also when anchors with more than one region are counted window by window."""
    monkeypatch.setattr(substring_dedup, "ANCHOR_REGIONS", crowd)
    docs = documents(spark)
    found = {r[0]: tuple(r)[1:] for r in substring_dedup.removal_digests(docs).collect()}
    assert found == plain_removals({r.doc_id: r.text for r in docs.collect()})


def test_cut_texts_keep_their_lines_and_columns(spark):
    passage, own = prose(2, 60), prose(9, 5)
    docs = documents(spark, [" ".join(passage), "  first\nline " + " ".join(passage) + "\n\n" + "\n".join(own), None])
    cut = substring_dedup.without_repeats(docs)
    assert cut.columns == docs.columns
    assert [r.text for r in cut.orderBy("doc_id").collect()] == [" ".join(passage), "first\nline " + "\n".join(own), None]


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert near_dedup.near_duplicate_groups(docs).count() == 0
    assert substring_dedup.removal_digests(docs).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(20, 40)] + [(3, 3), (50, 51), (51, 50), (51, 49)]
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect():
        found[r.component].add(r.id)
    assert found == {100: set(range(100, 161)), 7: {7, *range(20, 40)}, 49: {49, 50, 51}}


def test_signatures_equal_element_by_element_ones():
    def plain(elements, slots):
        best = [2**64 - 1] * slots
        for e in elements.tolist():
            order = list(range(slots))
            for d in range(slots):
                bits = int(mix(np.array([(e + (d + 1) * 0x9E3779B97F4A7C15) % 2**64], np.uint64))[0])
                k = d + ((bits & 0xFFFFFFFF) * (slots - d) >> 32)
                order[d], order[k] = order[k], order[d]
                best[order[d]] = min(best[order[d]], d << 32 | bits >> 32)
        return best

    rng = np.random.default_rng(0)
    sets = [rng.integers(0, 2**63, n).astype(np.uint64) for n in (1, 0, 3, 90)]
    found = signatures(np.concatenate(sets), np.repeat(np.arange(4), [len(s) for s in sets]), 4, 24)
    assert [row.tolist() for row in found] == [plain(s, 24) for s in sets]
