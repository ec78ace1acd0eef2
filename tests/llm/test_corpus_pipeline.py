import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where("length(text) > 60").first()
    # Made-up rows: an exact copy, a passage of the benchmark, texts without a letter.
    extra = spark.createDataFrame([
        (10_001, "Clean words that nobody else wrote, about a harbour in the morning and its boats.", "en", None, 1),
        (10_002, "Clean words that nobody else wrote, about a harbour in the morning and its boats.", "en", "s", 1),
        (10_003, "Intro. " + item.text + " Outro.", "en", "s", 1), (10_004, None, None, None, None), (10_005, "12 !", "en", "s", 4),
        (None, "A sentence without an id, but with enough words to be kept in the end.", "en", "s", 1)], docs.schema)
    rows = docs.union(extra).selectExpr("*", "doc_id as row", "'x' as component_id")
    left = rows
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, tables)
        assert left.columns == rows.columns, name
    ids = {r.doc_id for r in left.select("doc_id").collect()}
    assert {10_001, None} <= ids and not ids & {10_002, 10_003, 10_004, 10_005}
    packed = corpus_pipeline.training_sequences(spark, left, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows.limit(0), tables).count() == 0


def test_pipeline_runs_over_odd_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert corpus_pipeline.run(spark, tables).count() > 100
