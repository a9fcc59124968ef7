"""The pipeline's stages on small documents."""

import os

import corpus_pipeline


def test_one_document_of_each_group_stays(spark):
    text = "the tram to the harbour runs every ten minutes until late in the evening"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text.upper()), (3, "another text about a bakery"), (4, None)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]


def test_repeated_and_incomplete_rows_run_through_all_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert packed and all(0 < r["length"] <= 2048 for r in packed)


def test_filters_keep_columns_with_names_of_their_own(spark):
    """Also columns named like those that the operators add."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    names = ["score", "Lang_pred", "kept", "base_failed", "n_words", "row", "_doc", "runs"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 300").selectExpr(
        "*", *[f"doc_id * {i + 2} as `{name}`" for i, name in enumerate(names)])
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.apply_quality_rules,
                  corpus_pipeline.remove_repeated_passages, corpus_pipeline.remove_near_duplicates):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert len(rows) > 50 and all(r[name] == r["doc_id"] * (i + 2) for r in rows for i, name in enumerate(names))
