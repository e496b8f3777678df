"""Packed token matrices for training: one row per sequence, ready to be read without a tokenizer.

Every task packs the documents that it reads, a bounded number of tokens at a time, so no text or token moves between
machines. Only the last sequences of a block stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm.best_fit import best_fit_decreasing
from cohortforge.llm.tokens import END_ID, pieces, text_encoder, tokenizer_json

SEQUENCE_TOKENS = 1024
BLOCK_BYTES = 32 << 20
SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("token_ids", pa.binary()),
        ("position_ids", pa.binary()),
        ("cumulative_lengths", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
    ]
)
DDL = (
    "sequence_id long, token_ids binary, position_ids binary, cumulative_lengths array<int>, "
    "doc_ids array<long>, starts array<long>"
)


def block_rows(documents: list[tuple[int, bytes]], capacity: int, first: int) -> list[tuple]:
    """Sequences that hold the documents' ids; the first gets the number ``first``."""
    cut = [(i, start, ids[4 * start : 4 * (start + n)]) for i, ids in documents for start, n in pieces(len(ids) // 4, capacity)]
    place, offset, used = best_fit_decreasing([len(ids) // 4 for _, _, ids in cut], capacity)
    rows: list[list] = [[] for _ in range(used)]
    for k in np.lexsort((offset, place)).tolist():
        rows[place[k]].append(cut[k])
    out, counting = [], np.arange(capacity, dtype="<u4").tobytes()
    for number, segments in enumerate(rows):
        ids = b"".join(ids for _, _, ids in segments)
        room = 4 * capacity - len(ids)
        ends = np.cumsum([0] + [len(ids) // 4 for _, _, ids in segments]).tolist()
        positions = b"".join(counting[: len(ids)] for _, _, ids in segments) + counting[:room]
        padded = ids + END_ID.to_bytes(4, "little") * (room // 4)
        out.append((first + number, padded, positions, ends, [i for i, _, _ in segments], [start for _, start, _ in segments]))
    return out


def token_matrices(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows of ``capacity`` tokens, as little-endian unsigned 32-bit numbers.

    - ``token_ids``: the segments' ids one after another, then end ids up to the full width.
    - ``position_ids``: counts from 0 again at each segment, and at the padding.
    - ``cumulative_lengths``: where each segment starts, then where the last one ends.
    - ``doc_ids``, ``starts``: each segment's document and its first token's place there.

    Long documents are cut, and their pieces in order of ``starts`` give back every id. A null or empty text is an end id alone.
    Only ``doc_id`` and ``text`` are read, and an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size = text_encoder(definition), [], 0
        number = TaskContext.get().partitionId() << 40

        def flush() -> pa.RecordBatch:
            rows = block_rows(held, capacity, number)
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), SCHEMA.types)], schema=SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc_id, encoder.document(text.as_py())))
                size += len(held[-1][1])
                if size >= BLOCK_BYTES:
                    out = flush()
                    number, held, size = number + len(out), [], 0
                    yield out
        if held:
            yield flush()

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(pack, DDL)


def document_matrices(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token matrices of the ``documents`` table; ``tokenizer`` is the path of a tokenizer file."""
    return token_matrices(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json(tokenizer))
