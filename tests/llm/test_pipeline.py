import corpus_pipeline


def test_stages_keep_columns_and_lose_only_what_they_reject(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, data_dir).checkpoint()
        assert left.schema.names == docs.schema.names
        assert left.join(before, "doc_id", "left_anti").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, left, data_dir)
    assert packed.select("doc_id").distinct().count() == left.count() > 100
