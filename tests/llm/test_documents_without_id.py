from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import documents, prose


def test_documents_without_id_reach_the_sequences(spark):
    texts = [" ".join(prose(k, 80)) for k in (1, 1, 2, 3, 3)]
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("label") < 3, F.col("doc_id")))
    left = corpus_pipeline.near_dedup(spark, docs, "")
    assert sorted(r.label for r in left.collect()) == [0, 2, 3, 4]
    packed = corpus_pipeline.best_fit_packing(spark, corpus_pipeline.substring_dedup(spark, left, ""), "")
    assert packed.where("doc_id is null").count() == 2
