"""Entry points that train each model on a directory of staging tables and return its results.

If ``warehouse_dir`` is given, they read the star schema stored there instead of staging.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.learning import (
    categories,
    offers,
    regressions,
    repeat_purchase,
    segments,
)
from tillhouse.plans.model import open_model


def customer_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        segments.customer_segments(open_model(spark, data_dir, warehouse_dir))
    )


def forecast_store_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast each store's monthly revenue in 2024 from its trend and seasonality."""
    return regressions.forecast_store_revenue(
        open_model(spark, data_dir, warehouse_dir)
    )


def sales_volume_regression(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Regress product sales volume on rating, review count and price."""
    return regressions.sales_volume_regression(
        open_model(spark, data_dir, warehouse_dir)
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict repeat purchases in the second half of 2023, and include the actual outcomes."""
    return repeat_purchase.predict_repeat_purchase(
        open_model(spark, data_dir, warehouse_dir)
    )


def recommend_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recommend five products that each customer had not purchased as of mid-2023."""
    return cast_decimals_to_double(
        offers.recommend_products(open_model(spark, data_dir, warehouse_dir))
    )


def predict_missing_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict every product's category from its name and description."""
    return categories.predict_missing_category(
        open_model(spark, data_dir, warehouse_dir)
    )
