"""Ranked full-text search: each query's best documents by an exact BM25 score in whole numbers.

Documents are indexed in blocks. A block has one posting list per searched term: the documents that hold it, in order, and what one
occurrence of the term in the query would add to each one's score (its *impact*). Over the lists lies a sparse table of range maxima,
so the greatest impact between any two documents is found in constant time.

A query starts with the whole block as one interval. The terms' greatest impacts in an interval add up to a bound on every score in it.
The intervals with the highest bounds come first: each is split at the document with the greatest single impact, which is scored, and the
two sides get bounds of their own. Short intervals are scored whole. The search ends when no interval's bound reaches the lowest of the best
scores found. So whatever is skipped can't be among the results, and they are exact.

1. One pass over the texts writes the blocks, with counts of the documents, of their terms and of each searched term.
2. The summed counts give the terms' weights. One pass over the blocks answers all queries and passes on a few rows for each.

Queries are searched in groups of bounded size, so only that much is sent to the tasks, however many queries there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortforge.session import shared_root

RESULTS = 10
# Documents and postings that a block holds at most (one document more, if it alone has more postings).
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 32_768, 1_000_000
# Intervals of at most this many documents are scored whole, and so many intervals are taken up at once.
SHORT, AT_ONCE = 32, 64
# Distinct terms of all queries in one group, on average.
GROUP_TERMS = 500_000
# Saturation of repeated terms (times 1,000,000) and the share of length normalisation in percent.
SCALE, LENGTH_PERCENT = 1_000_000_000, 75

_LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased."""
    return (text or b"").translate(_LETTERS).split()


BLOCK = "doc_ids array<long>, lengths array<long>, term array<int>, place array<int>, times array<int>, counts array<long>"


def posting_blocks(docs: DataFrame, searched: list[bytes]) -> DataFrame:
    """Blocks of documents with the postings of the ``searched`` terms.

    A block's documents are in order of their ids. Its postings are in order of term and document: the term's number, the document's
    place in the block and how often the term occurs there. ``counts`` has the documents with each term.
    """
    number = {t: k for k, t in enumerate(searched)}

    def block(found: list[tuple[int, int, list[int], list[int]]]) -> pa.RecordBatch:
        found.sort(key=lambda d: d[0])
        term = np.array([t for d in found for t in d[2]], np.int32)
        place = np.repeat(np.arange(len(found), dtype=np.int32), [len(d[2]) for d in found])
        times = np.array([c for d in found for c in d[3]], np.int32)
        order = np.lexsort((place, term))
        columns = [
            np.array([d[0] for d in found], np.int64), np.array([d[1] for d in found], np.int64),
            term[order], place[order], times[order], np.bincount(term, minlength=len(number)).astype(np.int64),
        ]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]
        return pa.record_batch(lists, ["doc_ids", "lengths", "term", "place", "times", "counts"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, postings = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = terms(text.as_py())
                if own:
                    held = [(number[t], n) for t, n in Counter(own).items() if t in number]
                    found.append((doc_id, len(own), [t for t, _ in held], [n for _, n in held]))
                    postings += len(held)
                if len(found) == BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                    yield block(found)
                    found, postings = [], 0
        if found:
            yield block(found)

    return docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary")).mapInArrow(index, BLOCK)


class RangeMaxima:
    """The place of the greatest of the values between any two places (the first one of equals)."""

    def __init__(self, values: np.ndarray, longest: int):
        """Ranges of up to ``longest`` values can be asked for."""
        self.values, self.tables, half = values, [np.arange(len(values), dtype=np.int32)], 1
        while 2 * half <= longest:
            left, right = self.tables[-1][:-half], self.tables[-1][half:]
            self.tables.append(np.where(values[right] > values[left], right, left))
            half *= 2
        self.starts = np.cumsum([0, *map(len, self.tables[:-1])])
        self.tables = np.concatenate(self.tables)

    def places(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each range [low, high), none of them empty."""
        level = np.frexp(high - low)[1] - 1
        left, right = self.tables[self.starts[level] + low], self.tables[self.starts[level] + high - (1 << level)]
        return np.where(self.values[right] > self.values[left], right, left)


@dataclass
class Index:
    """One block, ready for search."""

    doc_ids: np.ndarray
    keys: np.ndarray  # term * documents + place, ascending
    impacts: np.ndarray
    maxima: RangeMaxima

    @classmethod
    def of(cls, block: dict[str, np.ndarray], documents: int, length: int) -> Index:
        """``documents`` and ``length`` are the number of documents and of their terms in the whole collection."""
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * block["lengths"] * documents // length
        times = block["times"].astype(np.int64)
        impacts = SCALE * times // (1000 * times + 8 * norm[block["place"]])
        keys = block["term"].astype(np.int64) * len(norm) + block["place"]
        return cls(block["doc_ids"], keys, impacts, RangeMaxima(impacts, int(block["counts"].max(initial=1))))

    def best(self, term: np.ndarray, weight: np.ndarray, results: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the block's best documents, best first, for distinct terms and their weights."""
        size, base = len(self.doc_ids), term * len(self.doc_ids)
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        bounds, lows, highs, splits = self._bounded(np.array([0]), np.array([size]), base, weight)
        least = 1  # a result's score is above 0
        while len(bounds):
            first = np.argpartition(-bounds, AT_ONCE)[:AT_ONCE] if len(bounds) > AT_ONCE else np.arange(len(bounds))
            low, high, split = lows[first], highs[first], splits[first]
            short = high - low <= SHORT
            # Whole short intervals, and of longer ones the document where they are split.
            found, total = self._scores(np.where(short, low, split), np.where(short, high, split + 1), base, weight)
            places, scores = np.append(places, found), np.append(scores, total)
            order = np.lexsort((places, -scores))[:results]
            places, scores = places[order], scores[order]
            if len(scores) == results:
                least = max(least, scores[-1])
            low, high, split = low[~short], high[~short], split[~short]
            new = self._bounded(np.append(low, split + 1), np.append(split, high), base, weight)
            bounds, lows, highs, splits = (np.append(np.delete(a, first), b) for a, b in zip((bounds, lows, highs, splits), new))
            # A document with the lowest score and a smaller id would still displace one, so equal bounds stay.
            stays = bounds >= least
            bounds, lows, highs, splits = bounds[stays], lows[stays], highs[stays], splits[stays]
        return places, scores

    def _bounded(self, low: np.ndarray, high: np.ndarray, base: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
        """Bound, ends and place of the greatest impact for each interval of documents."""
        start = np.searchsorted(self.keys, base + low[:, None])
        end = np.searchsorted(self.keys, base + high[:, None])
        held = end > start
        top = np.zeros(start.shape, np.int64)
        top[held] = self.maxima.places(start[held], end[held])
        impact = np.where(held, self.impacts[top] if len(self.impacts) else 0, 0) * weight
        bound, greatest = impact.sum(axis=1), impact.argmax(axis=1)
        some = bound > 0
        split = self.keys[top[some, greatest[some]]] - base[greatest[some]]
        return bound[some], low[some], high[some], split

    def _scores(self, low: np.ndarray, high: np.ndarray, base: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents with a term in separate intervals."""
        start = np.searchsorted(self.keys, base + low[:, None])
        held = np.searchsorted(self.keys, base + high[:, None]) - start
        count = held.ravel()
        posting = np.repeat(start.ravel() - np.cumsum(count) + count, count) + np.arange(count.sum())
        column = np.repeat(np.tile(np.arange(len(base)), len(low)), count)
        place, at = np.unique(self.keys[posting] - base[column], return_inverse=True)
        total = np.zeros(len(place), np.int64)
        np.add.at(total, at, self.impacts[posting] * weight[column])
        return place, total


def _group_results(docs: DataFrame, queries: list[tuple[int, dict[bytes, int]]], results: int) -> DataFrame:
    """Each block's best documents for each query of one group: (item_id, doc_id, score)."""
    searched = sorted({t for _, own in queries for t in own})
    blocks = posting_blocks(docs, searched).checkpoint()
    size = blocks.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    documents, length = size[0] or 0, size[1] or 0
    held = np.zeros(len(searched), np.int64)
    for term, n in blocks.select(F.posexplode("counts").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
    number = {t: k for k, t in enumerate(searched)}
    asked = [(i, np.array([number[t] for t in own], np.int64), np.array(list(own.values()), np.int64)) for i, own in queries if own]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                index = Index.of({n: batch.column(n)[row].values.to_numpy() for n in batch.schema.names}, documents, length)
                for item, term, times in asked:
                    places, scores = index.best(term, weights[term] * times, results)
                    columns = [np.full(len(places), item, np.int64), index.doc_ids[places], scores]
                    yield pa.record_batch([pa.array(c) for c in columns], ["item_id", "doc_id", "score"])

    return blocks.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The best documents for each query: (item_id, rank, doc_id, score), with ranks from 1 and equal scores by the smaller doc_id.

    ``docs`` has columns doc_id and text, ``queries`` item_id and text; others are not read. A term that a query repeats counts each time.
    The term's weight is ``floor(1000 ln((2N + 2) / (2df + 1)))``, with N documents, df of which have it. Documents without terms (null and
    blank texts) don't count, nor do rows without an id, and queries without terms find nothing. Rows that repeat a doc_id are documents of
    their own; queries that repeat an item_id are taken as one text. Empty tables give no rows.
    """
    shared_root(docs.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = Counter(terms(text.as_py()))
                yield pa.record_batch([pa.array([item] * len(own), pa.int64()), pa.array(own.keys(), pa.binary()), pa.array(own.values(), pa.int64())], ["item_id", "term", "times"])

    asked = queries.where("item_id is not null").select("item_id", F.col("text").cast("binary"))
    asked = asked.mapInArrow(split, "item_id long, term binary, times long").groupBy("item_id", "term").agg(F.sum("times").alias("times")).checkpoint()
    groups = asked.count() // GROUP_TERMS + 1
    found = None
    for group in range(groups):
        own: dict[int, dict[bytes, int]] = {}
        for item, term, times in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect():
            own.setdefault(item, {})[bytes(term)] = times
        part = _group_results(docs, sorted(own.items()), results)
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= results).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that come closest to each ``benchmark`` item: where its text may have leaked into the corpus."""
    tables = [spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")]
    return ranked_documents(*tables)
