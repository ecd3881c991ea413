"""Language identification: held-out accuracy on labelled commentaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.plans import language_id as L


def test_held_out_accuracy(spark, catalog):
    train, test = catalog.commentaries.randomSplit([0.7, 0.3], seed=11)
    model = L.fit(train)
    predictions = L.predict(model, test)
    labels = L._prepared(test).filter(F.col("label_name").isNotNull()).select("commentary_id", "label_name")
    acc = predictions.join(labels, "commentary_id").agg(
        F.avg((F.col("predicted_language") == F.col("label_name")).cast("double"))
    ).collect()[0][0]
    assert acc >= 0.95
    assert predictions.count() == test.filter(F.length("commentary_text") > 0).count()
    assert {r.predicted_language for r in predictions.select("predicted_language").distinct().collect()} <= set(L.LANGUAGES)


def test_texts_are_scored_once_for_predictions_and_accuracy(catalog):
    predictions, accuracy = L.commentary_language_id(catalog.commentaries)
    labels = L._prepared(catalog.commentaries).filter(F.col("label_name").isNotNull()).select("commentary_id", "label_name")
    right = predictions.join(labels, "commentary_id").filter("predicted_language = label_name").count()
    assert accuracy == right / labels.count() >= 0.95
    assert not set(predictions.inputFiles()) & set(catalog.commentaries.inputFiles())
