"""The whole corpus preparation on a small made-up table, and each stage's own input without rows."""

import corpus_pipeline


def test_documents_pass_through_every_stage(spark, tmp_path):
    prose = lambda k: " ".join(f"the hall{k}x{i} of day{k}x{i} and" for i in range(20))
    # The address is made up for the test.
    rows = [(i, prose(i), "en") for i in range(30)] + [(50, prose(3), "en"), (51, "too short", "en"), (52, None, None), (53, "", "en")]
    rows += [(60, prose(60) + " write a.b@example.org", "en"), (60, prose(61), "en"), (None, prose(62), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "lang as ids", "length(text) as n_chars")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    for name, df in (("documents", docs), ("labels", labels)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.restored and r.ids for r in got)
    found = {r.doc_id for r in got}
    assert set(range(30)) | {60, None} == found


def test_stages_take_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert found.count() == 0, name
