"""Documents rearranged so that a model learns to fill in a missing middle.

A document is cut at two points into prefix, middle and suffix. Sentinels go in front of the three parts, and the parts are put
into one of two orders:

- ``psm``: prefix, suffix, middle
- ``spm``: suffix, prefix, middle

Some documents stay as they are (``plain``). All choices follow from a hash of the document's id, so a rerun or a retried task gives the
same result.

The parts change places within one buffer. Two neighbouring blocks are exchanged by reversing each of them and then both together. Every
exchange can be undone the same way, which restores the exact text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


@dataclass(frozen=True)
class Choices:
    """Percentage of documents to rearrange and, of those, percentage in the order ``spm``; ``seed`` draws anew."""

    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1

    def draws(self, doc_id: int | None) -> list[int]:
        """Four 32-bit numbers that depend on the seed and the id alone."""
        digest = sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]


def exchange(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let the blocks [start, cut) and [cut, end) of the buffer change places."""
    for low, high in ((start, cut), (cut, end), (start, end)):
        block = buffer[low:high]
        block.reverse()
        buffer[low:high] = block


def rearrange(text: bytes, first: int, second: int, suffix_first: bool) -> bytearray:
    """The text cut at two byte offsets, with sentinels, in the order ``spm`` or else ``psm``."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, 0 if suffix_first else middle, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytes:
    """The text that was rearranged into ``output``."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "spm":
        exchange(buffer, 0, buffer.index(PREFIX), len(buffer))
    else:
        exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for sentinel in (PREFIX, MIDDLE, SUFFIX):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def _rearranged(doc_id: int | None, text: str, choices: Choices) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one document."""
    n, data = len(text), text.encode()
    a, b, chance, order = choices.draws(doc_id)
    if not text or any(s in data for s in (PREFIX, SUFFIX, MIDDLE)) or chance % 100 >= choices.rearranged:
        return n, "plain", None, None, data
    first, second = sorted((a % (n + 1), b % (n + 1)))
    # Cuts are counted in code points; in the buffer they lie after the bytes of those.
    start = first if len(data) == n else len(text[:first].encode())
    end = second if len(data) == n else start + len(text[first:second].encode())
    suffix_first = order % 100 < choices.suffix_first
    return n, "spm" if suffix_first else "psm", first, second - first, bytes(rearrange(data, start, end, suffix_first))


def fill_in_middle(docs: DataFrame, choices: Choices = Choices()) -> DataFrame:
    """One row per document: (doc_id, n, form, prefix_chars, middle_chars, output).

    ``n`` is the length of the text, and the two parts' lengths are null where ``form`` is ``plain``, all in code points. Null and empty
    texts stay plain and empty, as do texts that hold a sentinel, since they couldn't be told from cuts. Only ``doc_id`` and ``text`` are
    read. Rows that repeat an id are cut by the same draws, and rows without an id by those of an empty one. An empty table gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}
        for batch in batches:
            rows = [_rearranged(i, t.as_py() or "", choices) for i, t in zip(batch.column(0).to_pylist(), batch.column(1))]
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types.values())]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", *types])

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema).withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of each rearranged one."""

    def undo(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restore(o.as_py(), f).decode() for o, f in zip(outputs, forms.to_pylist())], pa.string())

    return F.arrow_udf(undo, "string")(output.cast("binary"), form)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each row of the ``documents`` table is rearranged, with digests of the result and of the text restored from it."""
    rows = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    restored = restored_text(F.col("output"), F.col("form"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
