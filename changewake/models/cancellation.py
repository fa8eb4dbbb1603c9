"""Predict the probability that a new order is cancelled within three days.

A logistic regression on features known at order time: the amount relative to its currency, whether
it was placed at night, whether the currency is foreign, and the user's past cancellation rate.
"""

import math
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake import storage
from changewake.functions.amounts import finite_or_null
from changewake.functions.ids import is_blank
from changewake.functions.times import timestamp_literal, utc_hour
from changewake.operators.capture import PAYLOAD_DEFAULTS
from changewake.operators.outcomes import OUTCOME_WINDOW, compute_order_outcomes
from changewake.scaling.joins import lookup_join
from changewake.sinks.folders import latest_version, publish_version

FEATURES = ("size", "at_night", "foreign", "user_odds")

NIGHT_ENDS_AT_HOUR = 6

# An amount above e^3 times the typical one is more likely a unit error than a larger order.
MAX_LOG_SIZE = 3.0

# Prevents a single outlier from skewing its currency's mean log amount.
MAX_LOG_AMOUNT = 20.0

# Pseudo-count that smooths a user's rate towards the base rate, so one order has little effect.
PRIOR_ORDERS = 3.0

# L2 regularization, comparable to adding a few uninformative orders.
RIDGE_PENALTY = 2.0


def get_placed_orders(records: DataFrame) -> DataFrame:
    """Return the model input: each order as it was placed, with its ``cancelled`` label."""
    return compute_order_outcomes(records, "user_id", "amount", "currency").drop(
        "completed_at"
    )


@dataclass(frozen=True)
class CancellationModel:
    """The fitted model: typical amount per currency, history per user and regression weights."""

    currencies: DataFrame
    users: DataFrame
    base_rate: float
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, placed_orders: DataFrame, known_until: datetime
    ) -> "CancellationModel":
        """Fit on stored ``get_placed_orders`` rows whose outcome window closed by ``known_until``."""
        orders = placed_orders.filter(
            F.col("created_at") < timestamp_literal(known_until - OUTCOME_WINDOW)
        )
        num_orders, num_cancelled = orders.agg(
            F.count("*"), F.count_if("cancelled")
        ).first()
        base_rate = (num_cancelled + 1) / (num_orders + 2)
        currency_stats = orders.groupBy(
            _currency_or_default().alias("currency_code")
        ).agg(F.avg(_clip(_log_amount(), MAX_LOG_AMOUNT)).alias("usual_log_amount"))
        user_stats = (
            orders.filter(~is_blank("user_id"))
            .groupBy("user_id")
            .agg(
                F.count("*").alias("user_orders"),
                F.count_if("cancelled").alias("user_cancelled"),
            )
        )
        model = cls(
            storage.materialize(currency_stats),
            storage.materialize(user_stats),
            base_rate,
            intercept=math.log(base_rate / (1 - base_rate)),
            weights=dict.fromkeys(FEATURES, 0.0),
        )
        if num_cancelled in (0, num_orders):
            return model

        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        train_df = assembler.transform(model._with_features(orders, in_training=True))
        train_df = train_df.select(
            "features", F.col("cancelled").cast("double").alias("label")
        )
        lr_model = LogisticRegression(
            regParam=RIDGE_PENALTY / num_orders, tol=1e-4
        ).fit(train_df)
        weights = dict(
            zip(FEATURES, map(float, lr_model.coefficients.toArray()), strict=True)
        )
        return replace(model, intercept=lr_model.intercept, weights=weights)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``risk``, predicted from ``created_at``, ``user_id``, ``amount`` and ``currency``."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        risk = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        features_df = self._with_features(orders, in_training=False)
        return features_df.select(*orders.columns, risk.alias("risk"))

    def save(self, folder: str) -> None:
        """Save the model as the next version in ``folder``."""
        spark = self.users.sparkSession
        params = {
            name: getattr(self, name) for name in ("base_rate", "intercept", "weights")
        }

        def write(path: str) -> None:
            self.currencies.write.parquet(f"{path}/currencies")
            self.users.write.parquet(f"{path}/users")
            storage.write_json(spark, f"{path}/regression.json", params)

        publish_version(spark, folder, write)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CancellationModel":
        """Load the latest model version from ``folder``."""
        path = latest_version(spark, folder)
        tables = (
            spark.read.parquet(f"{path}/{name}") for name in ("currencies", "users")
        )
        return cls(*tables, **storage.read_json(spark, f"{path}/regression.json"))

    def _with_features(self, orders: DataFrame, in_training: bool) -> DataFrame:
        orders = orders.withColumn("currency_code", _currency_or_default())
        orders = lookup_join(orders, self.currencies, ["currency_code"], "left")
        orders = lookup_join(orders, self.users, ["user_id"], "left")

        num_orders = F.col("user_orders")
        num_cancelled = F.col("user_cancelled")
        if in_training:
            # Leave the order's own outcome out of its user's history to avoid target leakage.
            num_orders = num_orders - 1
            num_cancelled = num_cancelled - F.col("cancelled").cast("int")
        rate = (num_cancelled + PRIOR_ORDERS * self.base_rate) / (
            num_orders + PRIOR_ORDERS
        )
        rate = F.coalesce(rate, F.lit(self.base_rate))
        log_size = F.coalesce(_log_amount() - F.col("usual_log_amount"), F.lit(0.0))
        return orders.withColumns(
            {
                "size": _clip(log_size, MAX_LOG_SIZE),
                "at_night": (utc_hour("created_at") < NIGHT_ENDS_AT_HOUR).cast(
                    "double"
                ),
                "foreign": (
                    _currency_or_default() != PAYLOAD_DEFAULTS["currency"]
                ).cast("double"),
                "user_odds": F.ln(rate / (1 - rate)),
            }
        )


def _currency_or_default() -> Column:
    normalized = F.upper(F.trim("currency"))
    return F.when(is_blank("currency"), PAYLOAD_DEFAULTS["currency"]).otherwise(
        normalized
    )


def _clip(value: Column, bound: float) -> Column:
    return F.when(F.abs(value) > bound, F.signum(value) * bound).otherwise(value)


def _log_amount() -> Column:
    """Return the natural log of the amount, or null unless it is finite and positive."""
    return F.ln(finite_or_null("amount"))
