"""Quality rules: counted text defects, then a likelihood ratio between trusted text and the raw corpus.

Two multinomials over hashed byte trigrams are estimated: one from trusted documents, one from the
whole corpus. A document's score is its trigrams' mean log ratio of the two, so length does not
matter. Text that the trusted documents rarely resemble scores far below zero. The same fixed
threshold decides for every document, so a decision never depends on sampling, order or partitioning.

Trigrams of bytes, not words, because they cover words that the trusted documents never use, in any
language the trusted documents include.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm.words import window_hashes, word_hashes

NGRAM_BUCKETS = 1 << 14
# The trusted multinomial is fitted on at most so many labelled documents, those first in hash order.
TRUSTED_DOCUMENTS = 20_000
# Mean log ratio below which a document is rejected. Prose like the trusted text scores around zero or above.
MIN_LOG_RATIO = -0.5
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

VERDICT = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("log_ratio", pa.float64()), ("kept", pa.bool_())]
)
VERDICT_DDL = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
    "base_failed: boolean, log_ratio: double, kept: boolean>"
)


def ngram_buckets(text: bytes) -> np.ndarray:
    """The bucket of each byte trigram; none for texts under three bytes."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.uint32)
    codes = codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]
    return codes * np.uint32(0x9E3779B1) >> np.uint32(32 - NGRAM_BUCKETS.bit_length() + 1)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log of trusted over raw probability for each bucket, from all of ``docs`` in one pass.

    ``trusted`` holds the ids of trusted documents; those beyond ``TRUSTED_DOCUMENTS`` are left out. Each
    task adds up its texts and hands on one row per bucket. Without a trusted text every ratio is zero.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS).withColumn("trusted", F.lit(True))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(ids), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, NGRAM_BUCKETS), np.int64)
        for batch in batches:
            for text, chosen in zip(batch.column("text"), batch.column("trusted").to_pylist()):
                own = np.bincount(ngram_buckets(text.as_py() or b""), minlength=NGRAM_BUCKETS)
                counts[0] += own
                if chosen:
                    counts[1] += own
        yield pa.record_batch([np.arange(NGRAM_BUCKETS), *counts], ["bucket", "raw", "trusted"])

    sums = texts.mapInArrow(count, "bucket long, raw long, trusted long").groupBy("bucket").agg(F.sum("raw"), F.sum("trusted"))
    raw, good = np.zeros(NGRAM_BUCKETS), np.zeros(NGRAM_BUCKETS)
    for bucket, in_raw, in_good in sums.collect():
        raw[bucket], good[bucket] = in_raw, in_good
    if not good.any():
        return np.zeros(NGRAM_BUCKETS)
    return np.log((good + 1) / (good + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words inside a ``size``-word window that occurs at least twice in the text, its first time included."""
    windows = window_hashes(word_hashes(words), size)
    if not len(windows):
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.nonzero(counts[which] > 1)[0]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def judge_text(text: bytes | None, ratios: np.ndarray) -> dict:
    """All counts and the verdict for one text; a null text counts as empty."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
    grams = ngram_buckets(text)
    score = float(ratios[grams].mean()) if len(grams) else 0.0
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "log_ratio": score,
        "kept": not failed and score >= MIN_LOG_RATIO,
    }


def verdict(text: Column, ratios: np.ndarray) -> Column:
    """A struct of counts, score and decision for each text."""

    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([judge_text(text.as_py(), ratios) for text in texts], VERDICT)

    return F.arrow_udf(judge, VERDICT_DDL)(text.cast("binary"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled good and harmless."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def judged_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Every document's counts, score and decision: (doc_id, then the fields of ``verdict``).

    Reads only ``doc_id`` and ``text``. Null, empty and blank texts have no words and fail the base rules.
    Repeated rows are judged alike. An empty table gives no rows.
    """
    return docs.select("doc_id", verdict(F.col("text"), log_ratios(docs, trusted)).alias("v")).select("doc_id", "v.*")


def accepted_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    return docs.where(verdict(F.col("text"), log_ratios(docs, trusted)).getField("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the ``documents`` table; ``labels`` name the trusted ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judged_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), trusted_ids(labels))
