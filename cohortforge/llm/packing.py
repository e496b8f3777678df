"""Packing documents into as few fixed-length training sequences as possible, with a proof of how few.

Only piece lengths matter for packing, so the texts are read once and never shuffled. Pieces are dealt into large
random partitions. Each is packed best fit decreasing and compared with a lower bound on its sequences. Where
they agree, no packing of that partition does better. Partitions with a gap give up the pieces of their unfilled
sequences, exchange them in new partitions and pack them again, now also in nearly decreasing orders, for as long as
that saves sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm.best_fit import bins_needed, repacked
from cohortforge.llm.tokens import pieces, text_encoder, tokenizer_json
from cohortforge.session import shared_root

SEQUENCE_TOKENS = 1024
PARTITION_PIECES = 200_000
REPACKING_ORDERS = 20
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECE + ", sequence_id long, offset long, gap boolean, filled boolean"


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's pieces: (doc_id, piece, start, length, ids_crc32)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.document(text.as_py())
                rows += [
                    (doc_id, k, start, length, crc32(ids[4 * start : 4 * (start + length)]))
                    for k, (start, length) in enumerate(pieces(len(ids) // 4, capacity))
                ]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, PIECE)


def _packed(rows: DataFrame, partitions: int, attempt: int, capacity: int) -> DataFrame:
    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.select(["doc_id", "piece", "start", "length", "ids_crc32"]).sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        place, offset, used = repacked(lengths, capacity, REPACKING_ORDERS if attempt else 0, attempt)
        fill = [0] * used
        for number, length in zip(place.tolist(), lengths.tolist()):
            fill[number] += length
        first = (attempt << 56) + (key[0].as_py() << 32)
        gap = used > bins_needed(lengths, capacity)
        for name, column in (
            ("sequence_id", place + first),
            ("offset", offset),
            ("gap", [gap] * len(place)),
            ("filled", [fill[number] == capacity for number in place.tolist()]),
        ):
            table = table.append_column(name, pa.array(column))
        return table

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(attempt)), F.lit(partitions)))
    return dealt.groupBy("part").applyInArrow(pack, PLACED).checkpoint()


def packed_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place of every piece: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A document longer than ``capacity`` tokens is cut into full pieces after a first one that may be shorter; others stay
    whole. A null or empty text is its end token alone. Only ``doc_id`` and ``text`` are read, and an empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    rows = token_pieces(docs, definition, capacity).checkpoint()
    placed = _packed(rows, rows.count() // PARTITION_PIECES + 1, 0, capacity)
    done, attempt = [], 1
    while True:
        loose = F.col("gap") & ~F.col("filled")
        old = placed.where(loose)
        count, sequences = old.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if not count:
            break
        again = _packed(old.select(rows.columns), count // PARTITION_PIECES + 1, attempt, capacity)
        if again.select("sequence_id").distinct().count() >= sequences:
            break
        done.append(placed.where(~loose))
        placed, attempt = again, attempt + 1
    for part in done:
        placed = placed.union(part)
    return placed.select(*rows.columns, "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 1,024 tokens; ``tokenizer`` is the path of a tokenizer file."""
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json(tokenizer))
