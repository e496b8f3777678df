"""Groups of documents linked by the Jaccard similarity of their word shingles, found by shared rare shingles.

All shingles are put into one order, rare ones first. Two sets that are similar enough must then share a shingle within a short prefix of
each. A prefix that is longer by k - 1 shingles than needed must share k of them. Each document picks its own k:

- A document of rare shingles takes the shortest prefix, where one common shingle makes a candidate.
- In a document of frequent shingles, each would bring many candidates to verify. It takes a longer prefix, as long as the candidates
  ruled out are estimated to save more than reading the further posting lists costs.

A pair is a candidate when it shares as many prefix shingles as the less demanding of the two asks for. This misses none: of the two
prefixes, the one that ends first in the common order alone must hold that many common shingles, and the other one then holds them too.

Verifying all candidates would take too long in a large group of near copies. So a long posting list first compares its documents with one
of them, the *hub*. Let t be the least similarity. The Jaccard distance obeys the triangle inequality, which leaves little to do:

- Documents linked to the hub are in its group and need no comparison with each other.
- Documents whose distance to the hub is beyond 2 (1 - t) can't be linked to those.
- Documents between the two limits are compared with all those within the outer one, in tasks of bounded size.
- Documents not linked to the hub go on, with another hub. After a few rounds, the pairs left are counted and verified one by one.

Full sets are compared only where small bitmaps of them don't already prove a pair too different.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cohortforge.llm.components import connected_components
from cohortforge.llm.near_dedup import WORDS, shingle_set
from cohortforge.session import fresh_folder

# Counters that estimate how many documents have a shingle; its hash picks the counter.
COUNTERS = 1 << 18
# The most common shingles that a document may ask for, and the cost of verifying a candidate in terms of reading a posting.
MOST_SHARED, VERIFY_COST = 16, 8
# Posting lists longer than this have hubs, in so many rounds.
LONG_LIST, HUB_ROUNDS = 50, 3
# Shingles estimated to be in more documents are known to be shared and needn't be counted, so that no task gathers a very long list.
COMMON = 10_000
# Lists of ids up to this length (8 bytes each) are sent to all tasks; longer ones are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# Partners of one document that are verified in one task.
PARTNERS = 1_000
# Words of 64 bits in a set's bitmap.
BITMAP = 128
# Shingles of the documents near one hub that one task compares with as many others, and columns it looks at together.
BLOCK_SHINGLES, COLUMNS = 1_000_000, 4_096


def set_profiles(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Rows (doc_id, n_shingles, digest) for all documents, and rows (counter, n) with how many shingles fell on each counter.

    A partition has at most one row per counter.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("counter", pa.int32()), ("n", pa.int64())])
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
            if sets:
                counts += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            columns = [batch.column(0), [len(s) for s in sets], [xxh3_128_digest(s) if len(s) else None for s in sets]]
            nothing = [pa.nulls(len(batch), t) for t in schema.types[3:]]
            yield pa.record_batch([pa.array(c, t) if isinstance(c, list) else c for c, t in zip(columns, schema.types)] + nothing, schema=schema)
        used = np.nonzero(counts)[0]
        nothing = [pa.nulls(len(used), t) for t in schema.types[:3]]
        yield pa.record_batch([*nothing, pa.array(used.astype(np.int32)), pa.array(counts[used])], schema=schema)

    return _texts(docs).mapInArrow(profile, "doc_id long, n_shingles long, digest binary, counter int, n long")


def shingle_frequency(counts: np.ndarray) -> np.ndarray:
    """For each counter, the estimated number of documents that have one of its shingles, at least one.

    All counters carry about the same load of rare shingles. What exceeds it by more than chance is due to frequent ones.
    """
    load = counts.mean()
    return np.maximum(counts - load - 4 * np.sqrt(load), 1)


def adaptive_prefix(shingles: np.ndarray, frequencies: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """A set's prefix, and how many of its shingles a similar set must share."""
    frequency = frequencies[(shingles % np.uint64(len(frequencies))).astype(np.int64)]
    order = np.lexsort((shingles, frequency))
    overlap = -(-percent * len(shingles) // 100)
    shared = np.arange(1, min(MOST_SHARED, overlap) + 1)
    postings = np.cumsum(frequency[order])[len(shingles) - overlap + shared - 1]
    # At most postings / shared documents can appear that often in the posting lists.
    best = int(np.argmin(postings * (1 + VERIFY_COST / shared)))
    return shingles[order[: len(shingles) - overlap + 1 + best]], best + 1


def prefix_posts(docs: DataFrame, copies: DataFrame, frequencies: np.ndarray, percent: int, words: int = WORDS) -> DataFrame:
    """Rows (shingle, doc_id, need, n) for the prefix shingles that several documents other than ``copies`` share; ``n`` is how many."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(i, own) for i, text in zip(batch.column(0).to_pylist(), batch.column(1)) if len(own := shingle_set(text.as_py(), words))]
            found = [adaptive_prefix(own, frequencies, percent) for _, own in sets]
            prefix = _lists([prefix for prefix, _ in found])
            common = frequencies[(prefix.values.to_numpy().view(np.uint64) % np.uint64(len(frequencies))).astype(np.int64)] > COMMON
            columns = [pa.array([i for i, _ in sets], pa.int64()), pa.array([need for _, need in found], pa.int32())]
            yield pa.record_batch([*columns, prefix, pa.ListArray.from_arrays(prefix.offsets, pa.array(common))], ["doc_id", "need", "shingle", "common"])

    found = _texts(docs).join(_if_few(copies), "doc_id", "left_anti").mapInArrow(cut, "doc_id long, need int, shingle array<long>, common array<boolean>")
    posts = found.select("doc_id", "need", F.explode(F.arrays_zip("shingle", "common")).alias("s"))
    posts = posts.select("s.shingle", "doc_id", "need", F.when(F.col("s.common"), F.pmod("doc_id", F.lit(COMMON))).alias("part"))
    counted = F.count("*").over(Window.partitionBy("shingle", "part"))
    return posts.withColumn("n", F.when(F.col("part").isNull(), counted).otherwise(COMMON)).where("n > 1").drop("part")


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int = WORDS, bitmaps: bool = False) -> DataFrame:
    """Rows (doc_id, size, shingles) for the documents in ``ids``, or with a bitmap of the shingles' hashes instead."""

    def bitmap(shingles: np.ndarray) -> np.ndarray:
        bits = np.zeros(64 * BITMAP, bool)
        bits[(shingles >> np.uint64(40)) % np.uint64(len(bits))] = True
        return np.packbits(bits).view(np.uint64)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words) for text in batch.column(1)]
            sizes = pa.array([len(s) for s in found], pa.int32())
            yield pa.record_batch([batch.column(0), sizes, _lists([bitmap(s) for s in found] if bitmaps else found)], ["doc_id", "size", "shingles"])

    chosen = _texts(docs).join(_if_few(ids.distinct().checkpoint()), "doc_id", "left_semi")
    return chosen.mapInArrow(sets, "doc_id long, size int, shingles array<long>").checkpoint()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(values))


def _if_few(ids: DataFrame) -> DataFrame:
    """The ids, marked for broadcast if a count shows that they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def side_by_side(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with both rows of ``sets``, as left and right. A document ``b`` with many partners is met in several tasks."""
    tasks = pairs.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("tasks"))
    mine = F.pmod(F.xxhash64("a"), F.col("tasks")).cast("int")
    sets = sets.select("doc_id", F.struct("size", "shingles").alias("own"))
    left = pairs.join(tasks, "b").select("a", "b", mine.alias("task")).join(sets.toDF("a", "left"), "a")
    right = sets.toDF("b", "right").join(tasks, "b").select("b", "right", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    return left.join(right, ["b", "task"])


def compared(pairs: DataFrame, docs: DataFrame, bitmaps: DataFrame, least: int, words: int = WORDS) -> tuple[DataFrame, DataFrame]:
    """The pairs (a, b) with a similarity of ``least`` percent or more, the similarity and the size of the first; and the sets compared.

    Common shingles share their bits. So two sets have at most as many of them as common bits, and those that share a bit with others.
    """
    bits = lambda words: F.aggregate(words, F.lit(0), lambda total, w: total + F.bit_count(w))
    further = [F.col(f"{side}.size") - bits(F.col(f"{side}.shingles")) for side in ("left", "right")]
    most = bits(F.zip_with("left.shingles", "right.shingles", lambda a, b: a.bitwiseAND(b))) + F.least(*further)
    possible = 100 * most >= least * (F.col("left.size") + F.col("right.size") - most)
    pairs = side_by_side(pairs, bitmaps).where(possible).select("a", "b").checkpoint()
    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), words)
    both = F.size(F.array_intersect("left.shingles", "right.shingles"))
    similarity = 100 * both / (F.col("left.size") + F.col("right.size") - both)
    found = side_by_side(pairs, sets).select("a", "b", similarity.alias("similarity"), F.col("left.size").alias("size"))
    return found.where(F.col("similarity") >= least).checkpoint(), sets


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each set in ``left`` (row) with each in ``right`` (column)."""
    elements = [np.concatenate(sets) for sets in (left, right)]
    rows = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (left, right)]
    common = np.intersect1d(*elements)
    places = [np.searchsorted(common, e) for e in elements]
    known = [(p < len(common)) & (common[np.minimum(p, len(common) - 1)] == e) if len(common) else np.zeros(len(e), bool) for p, e in zip(places, elements)]
    total = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(common), COLUMNS):
        parts = []
        for sets, own, place, held in zip((left, right), rows, places, known):
            here = held & (place >= first) & (place < first + COLUMNS)
            part = np.zeros((len(sets), min(COLUMNS, len(common) - first)), np.float32)
            part[own[here], place[here] - first] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total.astype(np.int64)


def near_hub_links(compared_with_hub: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the documents that are near a hub (in column b) but not linked to it: with each other and with those that are."""
    family = compared_with_hub.withColumn("linked", F.col("similarity") >= percent)
    blocks = F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int")
    hubs = family.groupBy("b").agg(blocks.alias("blocks"), F.count_if(~F.col("linked")).alias("open")).where("open > 0")
    family = family.join(hubs, "b").select("a", "b", "linked", "blocks", F.pmod(F.xxhash64("a"), "blocks").cast("int").alias("own")).join(sets.select(F.col("doc_id").alias("a"), "shingles"), "a")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = family.where("not linked").select("b", F.col("own").alias("row"), every.alias("column"), "a", "shingles")
    right = family.select("b", every.alias("row"), F.col("own").alias("column"), "a", "shingles", "linked")
    left, right = (rows.toDF(*(f"{side}_{c}" for c in rows.columns)) for side, rows in (("left", left), ("right", right)))

    def link(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            ids = [t.column(f"{side}_a").to_numpy() for side, t in (("left", left), ("right", right))]
            sets = [[s.values.to_numpy() for s in t.column(f"{side}_shingles")] for side, t in (("left", left), ("right", right))]
            sizes = [np.array([len(s) for s in own]) for own in sets]
            both = overlaps(*sets)
            similar = 100 * both >= percent * (sizes[0][:, None] + sizes[1] - both)
            # Documents linked to the hub are one group already. A link counts only if it joins two groups.
            known, place = np.unique(np.concatenate(ids), return_inverse=True)
            group = np.arange(len(known))
            group[place[len(ids[0]) :][right.column("right_linked").to_numpy()]] = len(known)
            for own, own_place, partners in zip(ids[0].tolist(), place, similar):
                partners = np.nonzero(partners)[0]
                others, first = np.unique(group[place[len(ids[0]) + partners]], return_index=True)
                for other, partner in zip(others.tolist(), ids[1][partners[first]].tolist()):
                    if other != group[own_place]:
                        group[group == other] = group[own_place]
                        found.append((own, partner))
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    units = [[f"{side}_{c}" for c in ("b", "row", "column")] for side in ("left", "right")]
    return left.groupBy(*units[0]).cogroup(right.groupBy(*units[1])).applyInArrow(link, "a long, b long")


def candidate_pairs(posts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents in different groups that share enough prefix shingles; ``posts`` has doc_id, size, need and group."""
    x, y = (posts.select("shingle", F.struct("doc_id", "size", "need", "group").alias(name)) for name in "xy")
    lengths = 100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")
    pairs = x.join(y, "shingle").where("x.doc_id < y.doc_id and x.group != y.group").where(lengths)
    shared = pairs.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    return shared.agg(F.count("*").alias("n"), F.first(F.least("x.need", "y.need")).alias("need")).where("n >= need").select("a", "b")


def hub_links(docs: DataFrame, posts: DataFrame, percent: int, words: int = WORDS) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) found by comparing the documents of long posting lists with hubs, and the rows of the lists that aren't settled by that.

    The hub is the document that is in most of the lists: in a group of copies, one that differs little from the others.
    """
    bitmaps = shingle_sets(docs, posts.select("doc_id"), words, bitmaps=True)
    lists = posts.groupBy("doc_id").agg(F.count("*").alias("lists"))
    posts, links = posts.join(lists, "doc_id").checkpoint(), []
    for _ in range(HUB_ROUNDS):
        hubs = posts.groupBy("shingle").agg(F.max_by("doc_id", F.struct("lists", "doc_id")).alias("hub"))
        posts = posts.join(hubs, "shingle").where("doc_id != hub")
        pairs = posts.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
        found, sets = compared(pairs, docs, bitmaps, 2 * percent - 100, words)
        linked = found.where(F.col("similarity") >= percent).select("a", "b")
        links += [linked, near_hub_links(found, sets, percent).checkpoint()]
        # Documents near a hub have met each other by now. They stay only in lists with some that are far from it.
        posts = posts.join(found.select(F.col("a").alias("doc_id"), F.col("b").alias("hub"), "similarity"), ["doc_id", "hub"], "left")
        far = posts.where("similarity is null").select("shingle").distinct()
        posts = posts.where(F.coalesce("similarity", F.lit(0)) < percent).join(far, "shingle", "left_semi").drop("hub", "similarity").checkpoint()
    return reduce(DataFrame.union, links), posts.drop("lists")


def set_links(docs: DataFrame, sizes: DataFrame, copies: DataFrame, frequencies: np.ndarray, percent: int, words: int = WORDS) -> DataFrame:
    """Links (a, b) that join the documents other than ``copies`` (doc_id), whose sets all differ, as all similar pairs would.

    ``sizes`` has each document's number of shingles (doc_id, size).
    """
    path = fresh_folder(docs.sparkSession, "shared-shingles")
    prefix_posts(docs, copies, frequencies, percent, words).write.parquet(path)
    posts = docs.sparkSession.read.parquet(path)
    links, left = hub_links(docs, posts.where(F.col("n") > LONG_LIST).drop("n"), percent, words)
    groups = connected_components(links).toDF("doc_id", "group")
    # One row per document, joined to its postings in one go.
    known = posts.select("doc_id").distinct().join(sizes, "doc_id").join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    posts = posts.where(F.col("n") <= LONG_LIST).drop("n").union(left.select("shingle", "doc_id", "need")).join(known, "doc_id")
    pairs = candidate_pairs(posts, percent).checkpoint()
    bitmaps = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), words, bitmaps=True)
    return links.union(compared(pairs, docs, bitmaps, percent, words)[0].select("a", "b"))


def similar_document_groups(docs: DataFrame, percent: int = 80, words: int = WORDS) -> DataFrame:
    """Each document's group of similar ones: (doc_id, n_shingles, component_id).

    A document's set has its distinct runs of ``words`` words, A-Z lower-cased, or the whole text as one if it has fewer words. Two
    documents are linked when their sets' Jaccard similarity is ``percent`` or more, and ``component_id`` is the smallest doc_id that links
    reach. Null, empty and blank texts have no set and stay alone. Documents with equal sets are linked without being compared. Only
    ``doc_id`` (unique, except for repeated rows) and ``text`` are read. A row without an id gets the group of a text with an equal set, or
    else a null group. An empty table gives no rows.
    """
    path = fresh_folder(docs.sparkSession, "shingle-profiles")
    set_profiles(docs, words).write.parquet(path)
    profiles = docs.sparkSession.read.parquet(path)
    counts = np.zeros(COUNTERS, np.int64)
    for counter, n in profiles.where("counter is not null").groupBy("counter").agg(F.sum("n")).toPandas().itertuples(index=False):
        counts[counter] = n
    profiles = profiles.where("counter is null").select("doc_id", "n_shingles", "digest")
    leads = profiles.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("lead"))
    copies = profiles.join(leads, "digest").where("doc_id != lead").select("doc_id").checkpoint()
    sizes = profiles.select("doc_id", F.col("n_shingles").alias("size")).distinct()
    links = set_links(docs, sizes, copies, shingle_frequency(counts), percent, words)
    groups = leads.join(connected_components(links).toDF("lead", "component"), "lead", "left").select("digest", F.coalesce("component", "lead").alias("group"))
    return profiles.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the ``documents`` table at a similarity of 0.8."""
    return similar_document_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
