"""Stages of the corpus pipeline on documents without an id of their own."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from pricefold.llm.quality import fit_on_labels, judge


def test_documents_without_an_own_id_go_through_all_stages(spark, root):
    folder = f"{root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    verdicts = judge(docs, fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    good = docs.join(verdicts.filter("kept").select("doc_id"), "doc_id").select(docs.columns).orderBy("doc_id").limit(40)
    # Made up for the test: a third of the ids are missing and another third are all the same.
    kind = F.pmod(F.xxhash64("text"), F.lit(3))
    docs = good.withColumn("doc_id", F.when(kind == 1, F.lit(-1)).when(kind == 2, F.col("doc_id")).cast("long")).localCheckpoint()
    ids = lambda rows: sorted((r.doc_id is None, r.doc_id or 0) for r in rows.select("doc_id").collect())
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.withColumn("row_id", F.monotonically_increasing_id()), folder)
    texts = {r.text for r in kept.collect()}
    assert ids(kept).count((True, 0)) > 1 and ids(kept).count((False, -1)) > 1
    masked = corpus_pipeline.mask_personal_data(spark, kept, folder)
    assert ids(masked) == ids(kept) and len(texts) == kept.count()
    mixed = corpus_pipeline.mix_to_weights(spark, masked, folder)
    assert {r.text for r in mixed.filter("doc_id is null").collect()}
    assert corpus_pipeline.pack_windows(spark, mixed, folder).filter("doc_id is null").count()


def test_quality_rules_judge_every_row(spark, root):
    folder = f"{root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    twice = docs.union(docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType)))
    kept = corpus_pipeline.keep_good_documents(spark, twice, folder)
    named, unnamed = kept.filter("doc_id is not null").count(), kept.filter("doc_id is null").count()
    assert named == unnamed > 0
