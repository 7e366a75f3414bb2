"""The corpus pipeline on a small table."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    leak = texts[5]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert 5 not in kept, "holds a benchmark text"
    assert not {31, 30} & set(kept), "near copies of document 3"
    assert not {i for i, t in enumerate(texts) if len((t or "").split()) < 50} & set(kept)
    assert {*range(30)} - {5} <= set(kept), "clean documents stay"
    assert all(r.n_tokens * 4 == len(r.token_ids) for r in kept.values())


def test_stages_keep_the_columns(spark, docs, clashing, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clashing = clashing.withColumns({n: F.lit("taken") for n in ("aside", "n_lines", "kept", "component_id", "gone")})
    for table in (docs, docs.limit(0), clashing):
        for _, step in corpus_pipeline.STAGES[:-1]:
            done = step(spark, table, scratch)
            assert done.dtypes == table.dtypes
            if table is clashing:
                assert done.where("failures != 'taken' OR n_words != 'taken' OR leaks != 'taken' OR removed_lines != 'taken'").count() == 0 < done.count()
        assert corpus_pipeline.encode_tokens(spark, table, scratch).count() == table.count()
