import corpus_pipeline


def test_stages_run_on_odd_rows_and_keep_the_columns(spark, odd_docs, vocabulary):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, odd_docs.limit(0), "")
        docs = stage(spark, docs, "").cache()
        assert docs.count() > 0 and empty.count() == 0, name
        assert docs.columns[: len(odd_docs.columns)] == odd_docs.columns
