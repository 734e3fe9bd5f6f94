"""The corpus pipeline, stage by stage on a small table with known cases."""

import corpus_pipeline
from tests.llm.test_line_dedup import tokens


def test_stages_take_effect_and_keep_clean_documents(spark, data_root):
    d = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{d}/documents.parquet")
    clean = spark.createDataFrame(
        [(-1, "The house stands in the garden of the town and the people there like it.", "en", "new", 73),
         (-2, None, "en", "new", 0), (-3, "0123 4567", "en", "new", 9)], docs.schema)
    before = docs.unionByName(clean)
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, d).persist()
        sizes.append(after.count())
        ids = {r.doc_id for r in after.select("doc_id").distinct().collect()}
        if name != "mix" and name != "tokens":
            assert -1 in ids and not {-2, -3} & ids, name
        if name != "tokens":
            assert after.schema.names == docs.schema.names
        if name == "line dedup":
            lines = [t for r in after.collect() for t in map(tokens, r.text.split("\n")) if t]
            assert len(lines) == len(set(lines))
        before = after
    assert sizes[0] >= sizes[1] >= sizes[2] > 0 and before.where("n_tokens > 0").count() > 0


def test_run_stores_every_stage(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 0
