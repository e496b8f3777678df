"""From raw documents to packed training sequences, in stages that each read what the last one wrote.

1. Quality rules: documents that fail are left out.
2. Near duplicates: one document of each group stays.
3. Repeated passages: runs of 50 words that an earlier document has are cut from the texts.
4. Packing: the remaining texts are placed in as few sequences of 1,024 tokens as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm.near_dedup import near_duplicate_groups
from cohortforge.llm.packing import packed_pieces
from cohortforge.llm.quality import accepted_documents, trusted_ids
from cohortforge.llm.substring_dedup import without_repeats
from cohortforge.llm.tokens import tokenizer_json
from cohortforge.session import fresh_folder

SIMILARITY_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return accepted_documents(docs, trusted_ids(spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without an id cannot be grouped and all stay."""
    named = docs.where("doc_id is not null")
    kept = near_duplicate_groups(named, SIMILARITY_PERCENT).where("kept").select("doc_id")
    return named.join(kept, named["doc_id"] == kept["doc_id"], "left_semi").union(docs.where("doc_id is null"))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    cut = without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed_pieces(docs, tokenizer_json())


STAGES = [
    ("quality rules", quality_rules),
    ("near dedup", near_dedup),
    ("substring dedup", substring_dedup),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written to the cluster's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_folder(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
