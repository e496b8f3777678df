"""Shards of nearly equal bytes that hold similar documents, cut by a k-d tree over document metadata.

Starting from all documents, a node is split along the dimension in which its documents spread
widest, at the point that divides its bytes as its shards divide. It ends when every leaf is one shard.

The split points come from histograms: each pass adds up the bytes per bin for all nodes of a level at once and
looks closer into the bin that holds the split point. The planner sees only bin totals, whose number depends
on the shards, not on the documents.

The coordinates are the text's length and the share of its bytes that go beyond one per character, which tells languages and scripts apart.
They depend on the text alone, with a text hash to order documents that agree in them. So copies of a text lie together and share a shard,
whatever their other columns hold, unless they are more than a small part of one. Copies of such a text are ordered by a hash of their ids
and can be divided.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortforge.session import shared_root

SHARDS = 40
ROW_BYTES = 16
BINS = 1024
# A split point is exact enough when the bin around it holds less than this part of a shard.
TOLERANCE = 0.001
# Copies of one text that together exceed this part of a shard may be divided.
HEAVY = 1 / 32
SLOT_GROUP_ROWS = 50_000
DIMENSIONS = ("letters", "length")


@dataclass
class Node:
    """A leaf with ``shards`` shards from ``first`` on or, once split, two nodes either side of ``at``."""

    first: int
    shards: int
    dimension: str = ""
    at: int = 0
    below: Node | None = None
    above: Node | None = None

    def leaves(self) -> list[Node]:
        return self.below.leaves() + self.above.leaves() if self.below else [self]

    def column(self) -> Column:
        """The first shard of the leaf that a document falls in."""
        if not self.below:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.at, self.below.column()).otherwise(self.above.column())


def located_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Rows (doc_id, size, text_crc32) and a whole number for each dimension."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("copy"),
        F.floor(1024 * (F.octet_length(text) - F.char_length(text)) / F.greatest(F.octet_length(text), F.lit(1))).cast("long").alias("accents"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    # At most shards / HEAVY texts can be this heavy.
    heavy = rows.groupBy("copy").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > total / shards * HEAVY)
    rows = rows.join(F.broadcast(heavy.select("copy", F.lit(True).alias("heavy"))), "copy", "left")
    within = F.when(F.col("heavy"), F.xxhash64("doc_id")).otherwise(F.xxhash64("copy"))
    order = F.pmod("copy", F.lit(1 << 16)) * (1 << 16) + F.pmod(within, F.lit(1 << 16))
    length = (F.log2("size") * 64).cast("long")
    return rows.select(
        "doc_id",
        "size",
        "text_crc32",
        (F.col("accents") * (1 << 32) + order).alias("letters"),
        (length * (1 << 32) + order).alias("length"),
    ).checkpoint()


def _split(rows: DataFrame, root: Node, extent: dict[str, int] | None) -> dict[str, int]:
    """Split every leaf that stands for more than one shard; returns each dimension's extent over all rows."""
    rows = rows.withColumn("node", root.column())
    ranges = [f(d).alias(f"{d}_{n}") for d in DIMENSIONS for n, f in (("low", F.min), ("high", F.max))]
    found = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *ranges).collect()}
    width = lambda r, d: r[f"{d}_high"] - r[f"{d}_low"] + 1
    extent = extent or {d: max(width(r, d) for r in found.values()) for d in DIMENSIONS}
    search = {}
    for leaf in root.leaves():
        if leaf.shards > 1:
            r, left = found.get(leaf.first), leaf.shards // 2
            leaf.dimension = max(DIMENSIONS, key=lambda d: width(r, d) / extent[d]) if r else DIMENSIONS[0]
            if r:
                target = r["bytes"] * left / leaf.shards
                low, high = r[f"{leaf.dimension}_low"], r[f"{leaf.dimension}_high"]
                search[leaf.first] = [leaf, low, high + 1, 0, target, r["bytes"] / leaf.shards * TOLERANCE]
            leaf.below, leaf.above = Node(leaf.first, left), Node(leaf.first + left, leaf.shards - left)
    while search:
        at, low, step = F.lit(None), F.lit(None), F.lit(None)
        for first, (leaf, start, end, *_) in search.items():
            here = F.col("node") == first
            at = F.when(here & (F.col(leaf.dimension) >= start) & (F.col(leaf.dimension) < end), F.col(leaf.dimension)).otherwise(at)
            low, step = F.when(here, start).otherwise(low), F.when(here, -(-(end - start) // BINS)).otherwise(step)
        bins = rows.select("node", "size", at.alias("at"), low.alias("low"), step.alias("step")).where("at is not null")
        sums: dict[int, dict[int, int]] = {}
        for node, number, size in bins.groupBy("node", F.expr("(at - low) div step").alias("bin")).agg(F.sum("size")).collect():
            sums.setdefault(node, {})[number] = size
        for first, (leaf, start, end, before, target, enough) in list(search.items()):
            step = -(-(end - start) // BINS)
            for number, size in sorted(sums[first].items()):
                if before + size >= target:
                    break
                before += size
            start += number * step
            search[first][1:4] = start, min(start + step, end), before
            if step == 1 or size <= enough:
                leaf.at = start if target - before < before + size - target else start + step
                del search[first]
    return extent


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard and its place there: (doc_id, size, text_crc32, law, shard, slot, grown_shard).

    ``size`` is the text's UTF-8 bytes and a fixed 16 for the row; shards are nearly equal in it. ``slot`` counts from 0 without
    gaps. ``grown_shard`` is null, as adding a shard moves every boundary. A null text counts as empty. Only
    ``doc_id`` and ``text`` are read. Repeated rows are placed like other copies. An empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    rows, root, extent = located_documents(docs, shards), Node(0, shards), None
    count = rows.count()
    while count and any(leaf.shards > 1 for leaf in root.leaves()):
        extent = _split(rows, root, extent)

    # Slots are counted in groups of bounded size, each starting where the groups before it end.
    groups = count // (shards * SLOT_GROUP_ROWS) + 1
    placed = rows.select("doc_id", "size", "text_crc32", root.column().alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"))
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "group").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "group").orderBy("doc_id")) - 1
    return placed.join(starts, ["shard", "group"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("start") + within).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table in 40 shards of nearly equal bytes."""
    return sharded_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
