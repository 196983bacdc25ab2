"""Predict which bank slip orders will be paid, so collection calls can target high-risk orders."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import is_true
from tillwork.model.documents import PAYMENT_SLIP_TERMS, documents, is_live, is_paid
from tillwork.operators.checkpoints import materialize
from tillwork.operators.joins import join_dimension
from tillwork.scope import Period, Scope
from tillwork.sources.locations import resolve_output_folder
from tillwork.sources.releases import OutDir, publish
from tillwork.sources.tables import Source, Tables, open_tables

SCORE_FROM = date(2017, 9, 1)
MODEL_NAME = "slip_payment_model"

_NUM_HASHED_FEATURES = 4096
_REG_PARAM = 0.01

# Clip probabilities to [epsilon, 1 - epsilon], since no outcome is certain.
_PROBABILITY_EPSILON = 1e-6


def slip_payment_risk(
    spark: SparkSession,
    source: Source,
    score_from: date = SCORE_FROM,
    out_dir: OutDir = None,
) -> DataFrame:
    """Train on slip orders before ``score_from`` and predict payment probability for the rest.

    Publishes the logistic regression model for use by :func:`score_slip_orders`.
    """
    tables = open_tables(spark, source)
    out_dir = resolve_output_folder(spark, out_dir).uri
    model = _train_model(
        _get_slip_orders(tables, Period(end=score_from - timedelta(days=1)))
    )
    with publish(spark, out_dir) as release:
        model.save(release.claim(MODEL_NAME))
    return score_slip_orders(spark, tables, out_dir, score_from)


def score_slip_orders(
    spark: SparkSession,
    source: Source,
    model_dir: str | os.PathLike,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Score slip orders with the latest model published to ``model_dir``, without retraining."""
    published_paths = Tables(spark, model_dir).paths()
    if MODEL_NAME not in published_paths:
        raise FileNotFoundError(
            f"no slip payment model has been published to {model_dir}"
        )
    model = LogisticRegressionModel.load(published_paths[MODEL_NAME][0])
    return _score_orders(
        model, _get_slip_orders(open_tables(spark, source), Period(score_from))
    )


def _get_slip_orders(tables: Tables, period: Period) -> DataFrame:
    """Return slip orders with their payment label and the features known at order time."""
    orders = documents(tables, ops.SALES, Scope(period)).filter(
        F.col("terms").isin(*PAYMENT_SLIP_TERMS)
    )
    customers = tables["partners"].select("partner_id", "registered_at", "person_type")
    features = {
        "channel": F.col("op").cast("string"),
        "terms": F.col("terms").cast("string"),
        "person_type": F.col("person_type"),
        "is_returning": F.col("registered_at") < F.col("doc_date"),
        "is_discounted": F.col("discount") + F.col("line_discounts") > 0,
        "has_total": is_true(F.col("total") > 0),
        "total": _log_scale_amount("total"),
        "freight": _log_scale_amount("freight"),
    }
    order_features = join_dimension(
        orders, customers, "partner_id", spread="doc_id"
    ).select(
        "doc_id",
        is_true(is_live() & is_paid()).alias("paid"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    return _with_hashed_features(order_features, list(features)).select(
        "doc_id", "paid", "features"
    )


def _log_scale_amount(amount_col: str) -> Column:
    """Apply log1p, as amounts span five orders of magnitude. Nulls and negatives count as 0."""
    return F.log1p(F.greatest(F.col(amount_col).cast("double"), F.lit(0.0)))


def _with_hashed_features(df: DataFrame, input_cols: list[str]) -> DataFrame:
    """Hash the input columns into a ``features`` vector.

    Feature hashing needs no fitting pass, ignores nulls and handles unseen categories.
    """
    return FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    ).transform(df)


def _train_model(orders: DataFrame) -> LogisticRegressionModel:
    train_df = materialize(
        orders.select(F.col("paid").cast("double").alias("label"), "features")
    )
    if train_df.select("label").distinct().count() < 2:
        # Training needs both classes. Fall back to two synthetic rows with identical features and
        # opposite labels, so the model predicts a probability of 0.5.
        synthetic_df = orders.sparkSession.range(2).select(
            F.col("id").cast("double").alias("label"), F.lit(0.0).alias("total")
        )
        train_df = _with_hashed_features(synthetic_df, ["total"])
    return LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(train_df)


def _score_orders(model: LogisticRegressionModel, orders: DataFrame) -> DataFrame:
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return model.transform(orders).select(
        "doc_id", "paid", clipped.alias("probability")
    )
