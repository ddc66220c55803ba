"""Regression model that estimates pay for offers that do not disclose it."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, expr, lit, log, sort_array

from offerlake.analytics import features
from offerlake.analytics.pay import with_pay_units
from offerlake.functions import pay
from offerlake.functions.text import normalize_name
from offerlake.operators.dimensions import normalize_offer_texts
from offerlake.operators.silver import Silver
from offerlake.sources.scratch import materialize

# L2 regularization: shrinks a token's coefficient as if it had this many extra typical-pay offers.
PRIOR_OFFERS = 10
MAX_ITERATIONS = 30
# The loss is quadratic for log-pay residuals up to this size (about 35%) and linear beyond it.
HUBER_DELTA = 0.3
IRLS_ITERATIONS = 2


def build_pay_examples(silver: Silver) -> DataFrame:
    """Build one example per offer with `tokens`, `split` and `actual_pay` (mean positive pay)."""
    salaries = with_pay_units(silver.child_table("salaries")).where("units > 0")
    labels = salaries.groupBy("offer_id").agg(
        pay.to_monthly_pay(avg("units")).alias("actual_pay")
    )
    tokens = features.tokens(
        portal="portal",
        employer=normalize_name("company_name"),
        levels=concat_ws("+", "levels"),
        contracts=concat_ws("+", sort_array("contracts")),
        level="levels",
        mode="modes",
        spec="specs",
        city=normalize_offer_texts("location"),
        title=features.words("title"),
        technology="technology_codes",
    )
    offers = features.with_technology_codes(silver).join(labels, "offer_id", "left")
    examples = materialize(
        offers.select("offer_id", "offer_date", "actual_pay", tokens)
    )
    return features.with_split(examples, "actual_pay")


def fit_pay_model(train: DataFrame) -> PipelineModel | None:
    """Fit a robust log-pay regression that adds `estimated_pay`; return None if `train` is empty.

    The effects of level, city, employer and so on are multiplicative, so they add up in log space.
    Huber loss limits the influence of misparsed amounts, which are off by orders of magnitude.
    It is minimised by iteratively reweighted least squares (IRLS), which converges in far fewer
    passes than the built-in Huber solver on sparse features.
    """
    count, mean_log_pay = train.agg(F.count("*"), avg(log("actual_pay"))).first()
    if not count:
        return None
    regression = LinearRegression(
        regParam=PRIOR_OFFERS / count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        weightCol="weight",
    )
    to_pay = SQLTransformer(
        statement="SELECT *, exp(prediction) AS estimated_pay FROM __THIS__"
    )
    pipeline = Pipeline(stages=[features.build_token_encoder(), regression, to_pay])

    labelled = train.select("tokens", log("actual_pay").alias("label"))
    weight = expr(
        f"{HUBER_DELTA} / greatest(abs(label - prediction), {HUBER_DELTA}) AS weight"
    )
    scored = labelled.withColumn("prediction", lit(mean_log_pay))
    for _ in range(IRLS_ITERATIONS):
        model = pipeline.fit(scored.select("tokens", "label", weight))
        scored = model.transform(labelled)
    return model


def estimate_pay(silver: Silver, model_path: str) -> DataFrame:
    """Fit on the TRAIN split, save the model to a new path, and estimate every offer's pay."""
    examples = build_pay_examples(silver)
    model = fit_pay_model(examples.where(col("split") == features.TRAIN))
    if model is None:
        scored = examples.withColumn("estimated_pay", lit(None).cast("double"))
    else:
        model.save(model_path)
        scored = model.transform(examples)
    return scored.select("offer_id", "split", "actual_pay", "estimated_pay")
