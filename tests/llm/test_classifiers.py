import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridestar.llm import jobs, quality_classifier, toxicity
from tests.llm.rows import ODD_TEXTS, documents, empty, prose


def test_isotonic_fit():
    values, weights = np.array([0.1, 0.5, 0.3, 0.3, 0.9, 0.8]), np.array([1, 1, 1, 2, 1, 3])
    fitted = quality_classifier.isotonic(values, weights)
    assert np.allclose(fitted, [0.1, 0.35, 0.35, 0.35, 0.825, 0.825])


def test_misspelled_words_score_like_the_words_they_disguise():
    # Made-up texts: "zorgblat" marks the toxic ones.
    clean = [prose(k, 120) for k in range(120)]
    marked = [prose(1000 + k, 120) + " zorgblat you zorgblat" for k in range(60)]
    model = toxicity.train(clean + marked, [0] * 120 + [1] * 60)
    assert model.word("zorgblat") > model.word("zorggblat") > 5 * abs(model.word("stretion"))


@pytest.mark.parametrize("score, label, least", [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.9)])
def test_held_out_labels(spark, score, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = score(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "score", label).toPandas()
    assert rows.score.between(0, 1).all()
    assert (rows.predicted == rows[label]).mean() > least
    ranks = rows.score.rank()
    positive = rows[label] == 1
    area = (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()
    assert area > 0.9


def test_odd_rows_and_no_labels(spark):
    frame = documents(spark, ODD_TEXTS)
    frame = frame.union(frame)
    none = spark.createDataFrame([], "doc_id bigint, label int")
    some = spark.createDataFrame([(k, k % 2) for k in range(1, 12)] + [(1, 1), (None, 1), (2, None)], "doc_id bigint, label int")
    measured = frame.withColumn("statistics", quality_classifier.statistics("text"))
    for examples in (none, some):
        model = toxicity.fit(frame, examples)
        scores = [r.score for r in frame.select(toxicity.scored_by(model, F.col("text"), spark).alias("score")).collect()]
        scores += [r.score for r in quality_classifier.classify(measured, examples).collect()]
        assert len(scores) == 4 * len(ODD_TEXTS)
        assert all(s == 0.5 if examples is none else 0 <= s <= 1 for s in scores)
    assert quality_classifier.classify(empty(spark).withColumn("statistics", quality_classifier.statistics("text")), some).count() == 0


def test_documents_may_have_a_label_and_a_score(spark):
    frame = documents(spark, [prose(k, 60) for k in range(12)]).selectExpr("*", "'own' label", "'own' score")
    some = spark.createDataFrame([(k, k % 2) for k in range(1, 12)], "doc_id bigint, label int")
    assert len(toxicity.fit(frame, some).amounts) == toxicity.BUCKETS
    rows = quality_classifier.classify(frame.withColumn("statistics", quality_classifier.statistics("text")), some).collect()
    assert {(r.document.label, r.document.score) for r in rows} == {("own", "own")} and all(0 <= r.score <= 1 for r in rows)
