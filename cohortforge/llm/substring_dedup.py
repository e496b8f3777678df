"""Removing long word passages that an earlier document already has.

A word goes when it lies in a run of ``size`` words (50 by default) that also occurs in a document with a smaller id.

Running every document through an automaton of the whole corpus would take work that grows with the square of
the corpus. So passages are matched only where two documents can share one:

1. Each window of ``size`` words is represented by its smallest 16-word hash, its *anchor*. Consecutive
   windows with the same anchor form a *region*. Equal windows have equal anchors, so only regions whose anchor
   occurs in two documents go on.
2. A region that occurs word for word in an earlier document is removed as a whole.
3. Among regions with equal anchors but different words, one copy of each is put into a shard by its anchor. Each
   shard builds a suffix automaton of its regions and runs them through it, which finds the windows that
   start in an earlier document.
4. An anchor with very many different regions would overfill its shard. Its windows are counted one by one
   instead, by hash, in an aggregation that needs no more memory for a frequent window than for a rare one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm.suffix_automaton import SuffixAutomaton
from cohortforge.llm.words import mix, window_hashes, word_hashes
from cohortforge.session import shared_root

WINDOW = 50
ANCHOR = 16
# Regions in one automaton (of at most 84 words each), and different regions of one anchor that may share it.
SHARD_REGIONS = 1_000
ANCHOR_REGIONS = 200


def text_regions(text: bytes, size: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Anchor hash, region hash, first window and number of windows of each region; no arrays under ``size`` words."""
    hashes = word_hashes(text.split())
    windows = window_hashes(hashes, size)
    if not len(windows):
        return ()
    low = window_hashes(hashes, anchor)
    place, held = np.arange(len(low)), 1
    span = size - anchor + 1
    while held < span:  # the leftmost smallest hash within `held` places, `held` doubling up to the span
        step = min(held, span - held)
        right = low[step:] < low[:-step]
        low, place = np.where(right, low[step:], low[:-step]), np.where(right, place[step:], place[:-step])
        held += step
    starts = np.concatenate([[0], np.nonzero(np.diff(place))[0] + 1])
    counts = np.diff(np.append(starts, len(place)))
    region = mix(windows[starts] + mix(windows[starts + counts - 1] + counts.astype(np.uint64)))
    return low[starts].view(np.int64), region.view(np.int64), starts, counts


def _regions(docs: DataFrame, size: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "anchor", "region", "start", "windows"]
        for batch in batches:
            found = [(i, r) for i, text in zip(batch.column(0).to_pylist(), batch.column(1)) if (r := text_regions(text.as_py(), size))]
            if found:
                ids = np.repeat([i for i, _ in found], [len(r[0]) for _, r in found])
                yield pa.record_batch([ids, *(np.concatenate([r[k] for _, r in found]) for k in range(4))], names)

    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(find, "doc_id long, anchor long, region long, start long, windows long")


def _cut_regions(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """Rows with the words of each chosen region or, where it is ``crowded``, a row with the hash of each of its windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("anchor", pa.int64()), ("start", pa.int64()), ("words", pa.binary()), ("window", pa.int64())])
        for batch in batches:
            rows = []
            for text, regions, doc_id in zip(batch.column("text"), batch.column("regions").to_pylist(), batch.column("doc_id").to_pylist()):
                words = text.as_py().split()
                for r in regions:
                    own = words[r["start"] : r["start"] + r["windows"] + size - 1]
                    if r["crowded"]:
                        hashes = window_hashes(word_hashes(own), size).view(np.int64).tolist()
                        rows += [(doc_id, r["anchor"], r["start"] + k, None, h) for k, h in enumerate(hashes)]
                    else:
                        rows.append((doc_id, r["anchor"], r["start"], b" ".join(own), None))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    by_doc = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("regions"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(by_doc, "doc_id")
    return texts.mapInArrow(cut, "doc_id long, anchor long, start long, words binary, window long")


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Runs of windows that start in an earlier document as well: (doc_id, start, windows), in words from 0."""
    shared_root(docs.sparkSession)
    regions = _regions(docs, size)
    shared = regions.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    regions = regions.join(shared.select("anchor"), "anchor").checkpoint()

    distinct = regions.groupBy("anchor", "region").agg(F.min("doc_id").alias("first"))
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants"))
    regions = regions.join(distinct, ["anchor", "region"]).join(variants, "anchor").checkpoint()
    copies = regions.where("doc_id > first").select("doc_id", "start", "windows")
    leading = regions.where("doc_id = first and variants > 1").withColumn("crowded", F.col("variants") > ANCHOR_REGIONS)
    cut = _cut_regions(docs, leading, size).checkpoint()
    single = cut.where("window is not null").select("window", "doc_id", "start")
    firsts = single.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = single.join(firsts, "window").where("doc_id > first").select("doc_id", "start", F.lit(1).cast("long").alias("windows"))

    def match(table: pa.Table) -> pa.Table:
        passages = [(i, start, words.split()) for i, start, words in zip(*(table.column(c).to_pylist() for c in ("doc_id", "start", "words")))]
        automaton = SuffixAutomaton((doc_id, words) for doc_id, _, words in passages)
        found = [
            (doc_id, start + k, 1)
            for doc_id, start, words in passages
            for k, first in automaton.first_owners(words, size).items()
            if first < doc_id
        ]
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in range(3)], ["doc_id", "start", "windows"])

    whole = cut.where("words is not null")
    shards = max(1, whole.count() // SHARD_REGIONS)
    whole = whole.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    return copies.union(single).union(whole.groupBy("shard").applyInArrow(match, "doc_id long, start long, windows long"))


def _kept(words: int, runs: list[dict] | None, size: int) -> np.ndarray:
    """Which of a text's words stay, given the runs of windows to remove."""
    edges = np.zeros(words + 1, np.int64)
    for run in runs or ():
        edges[run["start"]] += 1
        edges[run["start"] + run["windows"] + size - 1] -= 1
    return np.cumsum(edges[:-1]) == 0


def _with_runs(docs: DataFrame, size: int) -> DataFrame:
    """Rows (doc, runs): each document as a struct, whose columns may have any names, and its runs of repeated windows."""
    runs = repeated_windows(docs, size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    return docs.select(F.struct("*").alias("doc")).join(runs, F.col("doc.doc_id") == F.col("doc_id"), "left").select("doc", "runs")


def removal_digests(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Each document's words, removed words and the SHA-256 of those left: (doc_id, n_words, n_removed, kept_sha256).

    Only ``doc_id`` (unique) and ``text`` are read. Words are compared as they are, letter case included. The
    digest is of the words left, joined by single spaces. Null, empty and blank texts have no words. Texts under
    ``size`` words lose nothing. An empty table gives no rows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
                words = (text.as_py() or b"").split()
                left = words
                if runs:
                    left = [w for w, stays in zip(words, _kept(len(words), runs, size)) if stays]
                rows.append((len(words), len(words) - len(left), sha256(b" ".join(left)).hexdigest()))
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    joined = _with_runs(docs.select("doc_id", F.col("text").cast("binary").alias("text")), size).select("doc.doc_id", "doc.text", "runs")
    return joined.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut from ``text``; white space after a kept word stays as it was.

    Every document stays, if need be with an empty text. Its other columns are unchanged.
    """

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, runs.to_pylist()):
            text = text.as_py()
            if text and own:
                words = re.findall(rb"\S+\s*", text)
                text = b"".join(w for w, stays in zip(words, _kept(len(words), own, size)) if stays)
            out.append(None if text is None else text.decode())
        return pa.array(out, pa.string())

    joined = _with_runs(docs, size)
    text = F.arrow_udf(cut, "string")(F.col("doc.text").cast("binary"), F.col("runs"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def document_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of each row of the ``documents`` table."""
    return removal_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
