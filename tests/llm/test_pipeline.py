"""The stages of the corpus pipeline, on documents made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from starmart.session import scratch_path
from tests.conftest import data_dir

CLEAN = [" ".join(f"{w}{i}{j}" for j, w in enumerate(("river", "stone", "of", "the", "garden", "path") * 12)) for i in range(6)]
ROWS = [
    (1, CLEAN[0]), (1, CLEAN[0]),  # a row twice
    (2, CLEAN[1]), (3, CLEAN[0]),  # a copy under another id
    (2, CLEAN[2]), (3, CLEAN[3]),  # other texts under ids in use
    (None, CLEAN[4]), (None, CLEAN[1]), (4, None), (5, ""),
    (6, CLEAN[5] + " password=hunter2secret"),  # not a real password
]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    clashing = {c: F.lit(1) for c in ("score", "kept", "component_id", "fingerprint", "spans", "label", "row_number", "ids")}
    return spark.createDataFrame(ROWS, SCHEMA).withColumns(clashing).coalesce(1)


def kept(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_one_document_of_each_group_stays_and_no_unique_text_goes(spark, docs):
    left = pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert kept(left) == Counter([(1, CLEAN[0]), (2, CLEAN[1]), (2, CLEAN[2]), (3, CLEAN[3]), (None, CLEAN[4]), (4, None), ROWS[-1]])


def test_toxic_documents_go(spark, docs):
    root = data_dir("sf0.01")
    assert kept(pipeline.drop_toxic(spark, docs, root)) == Counter(ROWS)
    given, labels = (pipeline.table(spark, root, name) for name in ("documents", "labels"))
    left = pipeline.drop_toxic(spark, given, root).join(labels, "doc_id")
    counts = {r.toxic: r["count"] for r in left.groupBy("toxic").count().collect()}
    before = {r.toxic: r["count"] for r in labels.join(given, "doc_id").groupBy("toxic").count().collect()}
    assert counts.get(1, 0) < 0.2 * before[1] and counts[0] > 0.98 * before[0]


def test_documents_without_enough_words_go(spark, docs):
    left = pipeline.drop_low_quality(spark, docs, data_dir("sf0.01"))
    assert left.columns == docs.columns and all(text in CLEAN or text == ROWS[-1][1] for _, text in kept(left))


def test_secrets_are_replaced_and_lengths_kept_true(spark, docs):
    cleaned = pipeline.redact_secrets(spark, docs.withColumn("n_chars", F.lit(-1).cast("long")), "")
    assert kept(cleaned) == Counter([*ROWS[:-1], (6, CLEAN[5] + " [SECRET]")])
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in cleaned.collect())


def test_every_document_is_packed(spark, docs):
    pieces = pipeline.pack_documents(spark, docs, "").toPandas()
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024
    assert (pieces.doc_id == 4).sum() == 1 and pieces[pieces.doc_id == 4].length.item() == 1  # only its end


def test_the_whole_pipeline_on_few_and_on_no_documents(spark, docs):
    for rows in (docs, docs.limit(0)):
        root = scratch_path(spark, "corpus-input")
        rows.write.parquet(f"{root}/documents.parquet")
        pipeline.table(spark, data_dir("sf0.01"), "labels").write.parquet(f"{root}/labels.parquet")
        assert (pipeline.run(spark, root).count() > 0) == (rows is docs)
