from pyspark.sql import functions as F

from cohortforge.llm.sharding import sharded_documents
from tests.llm.made_up import documents, prose


def test_equal_texts_share_a_shard_whatever_their_language_is_called(spark):
    texts = [" ".join(prose(k // 2, 20 + k // 2 % 50)) for k in range(600)] + [""] * 16
    lang = F.when(F.col("label") % 3 == 0, "en").when(F.col("label") % 3 == 1, "fr")
    docs = documents(spark, texts).withColumn("lang", lang)
    placed = sharded_documents(docs, 5).join(docs.select("doc_id", "text"), "doc_id")
    spread = placed.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count()
    sizes = [r.bytes for r in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert spread == 0 and len(sizes) == 5 and max(sizes) < 1.02 * min(sizes)
