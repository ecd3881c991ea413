"""Tell a commentary's language from its text, to check and fill in language labels.

Labels are the stored `language` with white space trimmed and case folded,
where it names one of the catalog's 14 languages.  Features are hashed word
unigrams and character trigrams, built by Spark ML transformers; the model
is multinomial naive Bayes, trained on the labelled rows.  Everything runs
as Spark ML stages over the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.steps import stored

# The commentary languages of the catalog, spelled as they are reported.
LANGUAGES = [
    "Hindi", "English", "Marathi", "Telugu", "Tamil", "Gujarati", "Bengali",
    "Arabic", "Korean", "Russian", "French", "Punjabi", "German", "Mandarin",
]
FEATURE_BITS = 16


@dataclass(frozen=True)
class LanguageModel:
    model: PipelineModel
    accuracy: float


def _prepared(commentaries: DataFrame) -> DataFrame:
    text = F.lower(F.col("commentary_text"))
    # Every three characters in a row, written "a b c"; no two spaces are neighbours, so a match can't begin between characters.
    spaced = F.array_join(F.split(F.regexp_replace(text, r"\s+", " "), ""), " ")
    spelled = F.create_map(*[x for name in LANGUAGES for x in (F.lit(name.lower()), F.lit(name))])
    return commentaries.filter(F.length("commentary_text") > 0).select(
        "commentary_id",
        F.element_at(spelled, F.lower(F.regexp_replace("language", r"^\s+|\s+$", ""))).alias("label_name"),
        F.split(F.trim(text), r"\s+").alias("words"),
        F.regexp_extract_all(spaced, F.lit("(?s)(?=(. . .))"), F.lit(1)).alias("trigrams"),
    )


def _trained(labelled: DataFrame) -> PipelineModel:
    indexer = StringIndexer(inputCol="label_name", outputCol="label", handleInvalid="skip")
    stages = [
        indexer,
        HashingTF(inputCol="words", outputCol="f_words", numFeatures=1 << FEATURE_BITS),
        HashingTF(inputCol="trigrams", outputCol="f_trigrams", numFeatures=1 << FEATURE_BITS),
        VectorAssembler(inputCols=["f_words", "f_trigrams"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(labelled)


def _named(model: PipelineModel, data: DataFrame) -> DataFrame:
    """`commentary_id, label_name, predicted_language` for every row of `data`."""
    features = PipelineModel(stages=model.stages[1:]).transform(data)
    named = IndexToString(inputCol="prediction", outputCol="predicted_language", labels=model.stages[0].labels).transform(features)
    return named.select("commentary_id", "label_name", "predicted_language")


def _accuracy(named: DataFrame) -> float:
    right = (F.col("predicted_language") == F.col("label_name")).cast("double")
    return float(named.filter(F.col("label_name").isNotNull()).agg(F.avg(right)).first()[0] or 0.0)


def fit(commentaries: DataFrame) -> LanguageModel:
    """Train on labelled, non-empty rows; accuracy is measured on those rows."""
    labelled = _prepared(commentaries).filter(F.col("label_name").isNotNull())
    model = _trained(labelled)
    return LanguageModel(model, _accuracy(_named(model, labelled)))


def predict(model: LanguageModel, commentaries: DataFrame) -> DataFrame:
    """`commentary_id, predicted_language` for every commentary with non-empty text."""
    return _named(model.model, _prepared(commentaries)).select("commentary_id", "predicted_language")


def commentary_language_id(commentaries: DataFrame) -> tuple[DataFrame, float]:
    """(predictions, accuracy on labelled rows), both from one pass over the texts after training."""
    data = _prepared(commentaries)
    named = stored(_named(_trained(data.filter(F.col("label_name").isNotNull())), data), "languages")
    return named.select("commentary_id", "predicted_language"), _accuracy(named)
