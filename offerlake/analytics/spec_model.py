"""Specialisation classifier for offers that have none and are thus excluded from most facts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit

from offerlake.analytics import features
from offerlake.operators.dimensions import Dimensions
from offerlake.operators.silver import Silver
from offerlake.operators.specialisation import with_spec
from offerlake.sources.scratch import materialize

# Most hashed features never occur, so the default smoothing of 1 would dominate small classes.
SMOOTHING = 0.05


def build_spec_examples(silver: Silver, dimensions: Dimensions) -> DataFrame:
    """Build one example per offer with title and technology `tokens`, `split` and `d_spec_id`."""
    labelled = silver.with_offers(
        with_spec(silver.offers, dimensions, keep_unmatched=True)
    )
    tokens = features.tokens(
        title=features.words("title"), technology="technology_codes"
    )
    offers = features.with_technology_codes(labelled)
    examples = materialize(offers.select("offer_id", "offer_date", "d_spec_id", tokens))
    return features.with_split(examples, "d_spec_id")


def fit_spec_model(train: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes classifier in one pass; return None if `train` is empty."""
    label_indexer = StringIndexer(inputCol="d_spec_id", outputCol="label").fit(train)
    if not label_indexer.labels:
        return None
    to_spec = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    stages = [features.build_token_encoder(), NaiveBayes(smoothing=SMOOTHING), to_spec]
    return Pipeline(stages=stages).fit(label_indexer.transform(train))


def infer_specs(silver: Silver, dimensions: Dimensions, model_path: str) -> DataFrame:
    """Fit on the TRAIN split, save the model to a new path, and classify every offer."""
    examples = build_spec_examples(silver, dimensions)
    model = fit_spec_model(examples.where(col("split") == features.TRAIN))
    if model is None:
        scored = examples
        predicted = lit(None)
        confidence = lit(None)
    else:
        model.save(model_path)
        scored = model.transform(examples)
        predicted = col("predicted")
        confidence = array_max(vector_to_array(col("probability")))
    return scored.select(
        "offer_id",
        "split",
        "d_spec_id",
        predicted.cast("bigint").alias("predicted_spec_id"),
        confidence.cast("double").alias("confidence"),
    )
