"""The pipeline's stages on rows with missing or repeated keys and languages."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

DOC = "doc_id long, text string, lang string"
ONE, TWO, THREE = ("the old mill stands by the river and turns all day", "nobody knows where the grey cat sleeps at night",
                   "seven ships left the harbour before the storm came in")


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame([(1, ONE, "a"), (1, ONE, "a"), (None, TWO, "b"), (None, THREE, "c"),
                                  (5, THREE, "c"), (5, THREE, "d")], DOC).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(ONE, 1), (TWO, None), (THREE, 5)])


def test_leaks_without_a_key_go(spark, tmp_path):
    spark.createDataFrame([(1, ONE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, ONE, "a"), (None, TWO, "b"), (3, ONE, "a"), (3, THREE, "c")], DOC)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {(r.text, r.doc_id) for r in kept} == {(TWO, None), (THREE, 3)}


def test_documents_without_any_known_language_stay(spark):
    docs = spark.createDataFrame([(1, ONE, None), (2, TWO, None), (3, "12 + 5", None), (4, None, "a")], DOC)
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, None), (2, None)}


def test_columns_may_have_the_names_of_results(spark, tmp_path):
    labels = "doc_id long, quality int, toxic int"
    spark.createDataFrame([(1, 1, 0), (2, 0, 1)], labels).write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, ONE, "a", 0.5, "x", 7), (2, TWO, None, 0.1, "y", 8)],
                                 DOC + ", score double, lang_pred string, copies int")
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.mix_domains):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {(r.score, r.lang_pred, r.copies) for r in kept.collect()} <= {(0.5, "x", 7), (0.1, "y", 8)}


def test_texts_in_other_languages_go(spark):
    """Made up for the test: the last row's given language is wrong, and one has none."""
    german = "der alte Hund liegt vor dem Haus und schaut auf die Strasse"
    docs = spark.createDataFrame([(1, ONE, "en"), (2, TWO, "en"), (3, THREE, None), (4, german, "de"),
                                  (5, german + " und wartet", "de"), (6, "vor dem Haus liegt der alte Hund", None)], DOC)
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, "en"), (2, "en"), (3, "en")}


def test_texts_are_not_shuffled_to_drop_duplicates(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                      F.lit("en").alias("lang")).repartition(3)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(docs), "")
        assert kept.count() == kept.select("doc_id").distinct().count() > 39_000
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
