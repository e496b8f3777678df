import corpus_pipeline
from tests.llm.made_up import documents, prose


def test_stages_keep_columns_of_any_name(spark):
    passage = prose(2, 60)
    docs = documents(spark, [" ".join(passage), " ".join([*prose(8, 30), *passage]), " ".join(prose(9, 90)), None])
    docs = docs.selectExpr("words as `a.b`", "*", "doc_id as _id", "text as runs", "label as doc", "label as start", "doc_id as component_id", "label as kept")
    left = corpus_pipeline.near_dedup(spark, docs, "")
    cut = corpus_pipeline.substring_dedup(spark, left, "")
    assert cut.columns == left.columns == docs.columns
    rows = cut.orderBy("doc_id").collect()
    assert [r._id for r in rows] == [r.doc_id for r in rows] and len(rows) == 4
    assert rows[1].text.strip() == " ".join(prose(8, 30)) and rows[1].runs.endswith(passage[-1])


def test_stages_take_an_empty_table(spark):
    docs = documents(spark, [])
    for stage in (corpus_pipeline.near_dedup, corpus_pipeline.substring_dedup, corpus_pipeline.best_fit_packing):
        assert stage(spark, docs, "").count() == 0
