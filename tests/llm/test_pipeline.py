"""The corpus pipeline on the small extract."""

from __future__ import annotations

import corpus_pipeline
from roadtoll.llm.queries import read


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = read(spark, sf001, "documents")
    good = read(spark, sf001, "labels").where("quality = 1")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf001).cache()
        assert after.columns == docs.columns and 0 < after.count() <= before.count()
        if name == "quality classifier":
            assert after.join(good, "doc_id").count() >= 0.99 * good.count()
        before = after
    mixed = corpus_pipeline.STAGES[-1][1](spark, before, sf001)
    assert mixed.columns == [*docs.columns, "copy"] and mixed.count() > 0


def test_stages_leave_columns_with_clashing_names_alone(spark, sf001):
    rows = [(k, f"some text number {k}\nsecond line", "en", f"s{k}", 33, f"mine {k}", k) for k in range(5)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long, leaks string, removed_lines int")
    for stage in (corpus_pipeline.cut_boilerplate, corpus_pipeline.drop_benchmark_leaks):
        after = stage(spark, docs, sf001)
        assert after.schema.names == docs.schema.names
        assert sorted(map(repr, after.collect())) == sorted(map(repr, docs.collect()))
