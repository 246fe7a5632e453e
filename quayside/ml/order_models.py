"""Models that predict order outcomes: late delivery, shipping time and returns.

All features are categorical and hashed into a fixed-size vector. No vocabulary has to be fitted, and null
or unseen values contribute nothing to a prediction.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, month, weekday, when

from quayside.analytics.inputs import read_orders_with_id
from quayside.defaults import TRAINING_CUTOFF
from quayside.functions.measures import safe_ratio
from quayside.functions.text import lower_label
from quayside.jobs import job
from quayside.operators.literals import create_literal_df
from quayside.sources.tables import RETURNS, read_source
from quayside.storage.lake import Lake
from quayside.storage.scratch import materialize

HASH_BUCKETS = 2**14

# Inverse prior variance of each coefficient (L2 regularization). It shrinks rare categories toward the mean,
# and its effect decreases as the number of orders grows.
PRIOR_PRECISION = 2.0

# Two featureless examples with negligible weight, so that a model can be fitted even with no orders.
_PRIOR_EXAMPLES = ({"label": 0, "weight": 1e-3}, {"label": 1, "weight": 1e-3})


def order_time_features() -> dict[str, Column]:
    """Return the features available when an order is placed."""
    return {
        "mode": col("shipping_mode"),
        "schedule": col("days_shipping_scheduled"),
        "region": col("order_region"),
        "country": col("order_country"),
        "weekday": weekday("order_day"),
        "month": month("order_day"),
    }


def shipped_order_features() -> dict[str, Column]:
    """Return the product and delivery features available once an order has shipped."""
    return {
        "department": col("department_name"),
        "category": col("category_name"),
        "delivery": col("delivery_status"),
        "late": col("late_delivery_risk"),
        "discount_band": F.round(safe_ratio("discount", "sales") * 20),
    }


@dataclass(frozen=True)
class OrderModel:
    """A linear model of one outcome, stored in the lake under ``models/<name>``."""

    name: str
    features: Callable[[], dict[str, Column]]
    is_classifier: bool

    def train(self, lake: Lake, orders: DataFrame, label: Column) -> None:
        """Fit the model on orders with a non-null ``label`` and save it.

        Orders with identical features and label become one weighted example, so they add no cost per iteration.
        """
        inputs = self._inputs()
        prior = create_literal_df(
            lake.spark, _PRIOR_EXAMPLES, "label double, weight double"
        )
        examples = materialize(
            orders.withColumns({**inputs, "label": label.cast("double")})
            .dropna(subset="label")
            .groupBy(*inputs, "label")
            .agg(count("*").alias("weight"))
            .unionByName(prior, allowMissingColumns=True)
        )
        order_count = examples.agg(F.sum("weight")).first()[0]
        hasher = FeatureHasher(
            numFeatures=HASH_BUCKETS, inputCols=list(inputs), outputCol="features"
        )
        model = Pipeline(
            stages=[hasher, self._estimator(PRIOR_PRECISION / order_count)]
        ).fit(examples)
        model.write().overwrite().save(lake.path(f"models/{self.name}"))

    def score(self, lake: Lake, orders: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's probability or predicted value to the orders as ``output_col``."""
        model = PipelineModel.load(lake.path(f"models/{self.name}"))
        prediction = (
            vector_to_array(col("probability"))[1]
            if self.is_classifier
            else col("prediction")
        )
        return model.transform(orders.withColumns(self._inputs())).select(
            *orders.columns, prediction.alias(output_col)
        )

    def train_and_score(
        self,
        lake: Lake,
        orders: DataFrame,
        label: Column,
        cutoff: date,
        output_col: str,
    ) -> DataFrame:
        """Train on orders before ``cutoff`` and score the rest. Orders with a null date are excluded."""
        self.train(lake, orders.filter(col("order_day") < cutoff), label)
        return self.score(lake, orders.filter(col("order_day") >= cutoff), output_col)

    def _inputs(self) -> dict[str, Column]:
        return {
            f"feature_{name}": lower_label(value.cast("string"))
            for name, value in self.features().items()
        }

    def _estimator(self, reg_param: float) -> Estimator:
        estimator_cls = LogisticRegression if self.is_classifier else LinearRegression
        return estimator_cls(
            weightCol="weight", regParam=reg_param, standardization=False, tol=1e-3
        )


LATE_DELIVERY = OrderModel("late_delivery", order_time_features, is_classifier=True)
SHIPPING_DAYS = OrderModel("shipping_days", order_time_features, is_classifier=False)
RETURN_PROPENSITY = OrderModel(
    "return_propensity", shipped_order_features, is_classifier=True
)


@job
def late_delivery_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on historical orders and predict each new order's probability of late delivery."""
    lake = Lake(spark, target_dir)
    orders = read_orders_with_id(spark, source_dir)
    risk = col("late_delivery_risk")
    scored = LATE_DELIVERY.train_and_score(
        lake, orders, when(risk.isin(0, 1), risk), cutoff, "late_probability"
    )
    return scored.select("order_id", risk, "late_probability")


@job
def shipping_days_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on historical orders and predict each new order's actual shipping time in days."""
    lake = Lake(spark, target_dir)
    orders = read_orders_with_id(spark, source_dir)
    actual_days = col("days_shipping_real")
    scheduled_days = col("days_shipping_scheduled")
    return SHIPPING_DAYS.train_and_score(
        lake, orders, actual_days, cutoff, "estimate"
    ).select(
        "order_id",
        scheduled_days.alias("scheduled_days"),
        actual_days.alias("real_days"),
        greatest("estimate", lit(0.0)).alias("predicted_days"),
    )


@job
def return_propensity_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on historical orders and predict each shipped order's probability of being returned."""
    lake = Lake(spark, target_dir)
    returned_ids = read_source(spark, source_dir, RETURNS.source).select("order_id")
    orders = (
        read_orders_with_id(spark, source_dir)
        .join(
            returned_ids.distinct().withColumn("was_returned", lit(True)),
            "order_id",
            "left",
        )
        .fillna({"was_returned": False})
    )
    scored = RETURN_PROPENSITY.train_and_score(
        lake, orders, col("was_returned"), cutoff, "return_probability"
    )
    return scored.select("order_id", "was_returned", "return_probability")
