"""Repeat purchase prediction, using logistic regression on each customer's purchase history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.entities import is_known
from tillhouse.plans.model import SalesModel
from tillhouse.storage.scratch import checkpoint

CUT_OFF = date(2023, 7, 1)
REG_PARAM = 0.01

# Weights are rounded to this many decimals to remove floating-point noise from summation order.
_DECIMALS = 6


def predict_repeat_purchase(
    model: SalesModel, cut_off: date = CUT_OFF, horizon_months: int = 6
) -> DataFrame:
    """Predict the probability that each customer seen before ``cut_off`` buys within the horizon.

    The model is trained on a snapshot from one horizon earlier, whose labels are fully observed by
    the cut-off. The returned ``bought_again`` is the actual outcome; it is included for evaluation
    only and is never used in training.
    """
    cut_off_date = F.lit(cut_off.isoformat()).cast("date")
    snapshot_dates = {
        "now": cut_off_date,
        "earlier": F.add_months(cut_off_date, -horizon_months),
    }
    grouped = model.sales.where(is_known("customer_id")).groupBy("customer_id")
    customers = checkpoint(
        grouped.agg(
            *(
                _customer_snapshot_as_of(day, horizon_months).alias(name)
                for name, day in snapshot_dates.items()
            )
        )
    )

    def select_snapshot(snapshot_name: str) -> DataFrame:
        return customers.select("customer_id", f"{snapshot_name}.*").where(
            "past_orders > 0"
        )

    probability = _fit_probability_expr(select_snapshot("earlier")).alias("probability")
    return select_snapshot("now").select(
        "customer_id", "past_orders", "recency_days", probability, "bought_again"
    )


def _customer_snapshot_as_of(as_of: Column, horizon_months: int) -> Column:
    """Build a struct of a customer's point-in-time features and purchase label for the horizon."""
    sale_date = F.col("sale_date")
    past_sale_date = F.when(sale_date < as_of, sale_date)
    return F.struct(
        F.count(past_sale_date).alias("past_orders"),
        F.count_if(past_sale_date >= F.add_months(as_of, -horizon_months)).alias(
            "recent_orders"
        ),
        F.datediff(as_of, F.max(past_sale_date)).alias("recency_days"),
        F.bool_or(
            (sale_date >= as_of) & (sale_date < F.add_months(as_of, horizon_months))
        ).alias("bought_again"),
    )


def _feature_columns() -> list[Column]:
    return [F.log1p("past_orders"), F.log1p("recent_orders"), F.sqrt("recency_days")]


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit the model; return a probability expression over ``_customer_snapshot_as_of`` columns."""
    total, positives = examples.agg(F.count("*"), F.count_if("bought_again")).first()
    if positives in (0, total):
        # With only one class in the training data, fall back to the Laplace-smoothed base rate.
        return F.lit((positives + 1) / (total + 2))
    training = examples.select(
        array_to_vector(F.array(*_feature_columns())).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    lr_model = LogisticRegression(regParam=REG_PARAM).fit(training)
    weights = lr_model.coefficients.toArray().round(_DECIMALS).tolist()
    log_odds = round(lr_model.intercept, _DECIMALS) + sum(
        x * w for x, w in zip(_feature_columns(), weights)
    )
    return 1 / (1 + F.exp(-log_odds))
