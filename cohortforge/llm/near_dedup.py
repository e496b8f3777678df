"""Near-duplicate groups of documents by word shingles.

Documents are linked when the Jaccard similarity of their shingle sets reaches a threshold, and
linked documents form a group. The work goes from cheap to exact:

1. One pass over the texts gives each document its set's size, a digest of the set and a SuperMinHash
   signature cut into bands. Documents with equal sets collapse to the one with the smallest id.
2. Documents sharing a band are candidates; their connected components are *families*.
3. Each family's texts meet in a task, which compares full sets. Families too large for one
   task are cut into blocks, and every pair of blocks is compared.
4. The confirmed links are joined into groups.

The default signature (28 bands of 5) misses two sets of similarity 0.85 with a chance below one in
ten million, and of 0.8 below one in fifty thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cohortforge.llm.components import connected_components
from cohortforge.llm.superminhash import band_keys, signatures
from cohortforge.llm.words import window_hashes, word_hashes
from cohortforge.session import shared_root

WORDS = 5
BANDS, BAND_ROWS = 28, 5
# Shingles that a task signs at once, and that one block of a family may hold.
SIGNED_AT_ONCE = 1 << 16
BLOCK_SHINGLES = 4_000_000


def shingle_set(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's ``words``-word shingles, A-Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    hashes = word_hashes((text or b"").lower().split())
    return np.unique(window_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def shingle_profiles(docs: DataFrame, words: int = WORDS, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Rows (doc_id, n_shingles, digest, bands): the set's size, its 128-bit digest and its band keys."""

    def rows(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets])
        values = signatures(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets), bands * band_rows)
        keys = pa.array(band_keys(values, band_rows).view(np.int64).ravel())
        return pa.record_batch(
            [
                pa.array(ids, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array([xxh3_128_digest(s) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), keys),
            ],
            ["doc_id", "n_shingles", "digest", "bands"],
        )

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                sets.append(shingle_set(text.as_py(), words))
                held += len(sets[-1])
                if held >= SIGNED_AT_ONCE:
                    yield rows(ids, sets)
                    ids, sets, held = [], [], 0
        if ids:
            yield rows(ids, sets)

    texts = docs.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(profile, "doc_id long, n_shingles long, digest binary, bands array<long>")


def linked_pairs(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the sets exactly as all pairs with a similarity of ``percent`` or more would.

    A set can only reach the threshold with another one if they share an element among its rarest
    few (all but ``percent`` of it, and one more). So each set looks up just those, and only sets not
    joined with it yet are compared in full.
    """
    order = sorted(range(len(ids)), key=lambda i: len(sets[i]))
    sets, ids = [sets[i] for i in order], [ids[i] for i in order]
    _, code, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    codes = np.split(code, np.cumsum([len(s) for s in sets])[:-1])
    group, holders, links = np.arange(len(ids)), {}, []
    for i, own in enumerate(codes):
        need = -(-percent * len(own) // 100)
        rare = own[np.lexsort((own, counts[own]))][: len(own) - need + 1]
        found = [holders[c] for c in rare.tolist() if c in holders]
        near = np.unique(np.concatenate([np.array(f) for f in found])) if found else np.zeros(0, np.int64)
        for j in near.tolist():
            if group[j] == group[i] or 100 * len(codes[j]) < percent * len(own):
                continue
            both = len(np.intersect1d(own, codes[j], assume_unique=True))
            if 100 * both >= percent * (len(own) + len(codes[j]) - both):
                links.append((ids[i], ids[j]))
                group[group == group[i]] = group[j]
        for c in rare.tolist():
            holders.setdefault(c, []).append(i)
    return links


def near_links(docs: DataFrame, profiles: DataFrame, percent: int, words: int = WORDS) -> DataFrame:
    """Confirmed links (a, b) between documents with different sets, enough to connect every group."""
    distinct = profiles.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("d"))
    posts = distinct.select("d.doc_id", F.explode("d.bands").alias("band"))
    first = posts.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = posts.join(first, "band").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    family = connected_components(edges).withColumnRenamed("id", "doc_id").withColumnRenamed("component", "family")

    member = family.join(profiles.select("doc_id", "n_shingles"), "doc_id")
    size = member.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    unit = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    unit = member.join(size, "family").select("doc_id", "family", own.alias("own"), unit.alias("other"))
    unit = unit.select("doc_id", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    texts = docs.select("doc_id", F.col("text").cast("binary")).join(unit, "doc_id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets = [], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            sets += [shingle_set(text.as_py(), words) for text in batch.column("text")]
        links = linked_pairs(ids, sets, percent)
        yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return texts.groupBy("family", "low", "high").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 85, words: int = WORDS) -> DataFrame:
    """Each document's group of near duplicates: (doc_id, n_shingles, component_id, kept).

    ``component_id`` is the smallest doc_id that links of at least ``percent`` similarity reach, the
    document's own included, and ``kept`` marks that document. Only ``doc_id`` (unique) and ``text``
    are read. A null, empty or blank text has no shingles and stays alone. An empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    profiles = shingle_profiles(docs, words).checkpoint()
    groups = connected_components(near_links(docs, profiles, percent, words))
    lead = profiles.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("lead"))
    lead = lead.join(groups, F.col("lead") == F.col("id"), "left").select("digest", F.coalesce("component", "lead").alias("group"))
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    return (
        profiles.select("doc_id", "n_shingles", "digest")
        .join(lead, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table at a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
