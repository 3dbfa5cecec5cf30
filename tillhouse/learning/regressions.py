"""Closed-form least-squares models. Both need only sums, so each is fitted in one aggregation."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analyses.periods import MONTHS_PER_YEAR
from tillhouse.functions.dates import sale_month, sale_year
from tillhouse.functions.money import safe_divide
from tillhouse.plans.entities import PRODUCT, STORE
from tillhouse.plans.model import SalesModel

# Forecast outputs with an absolute value below this are reported as 0.
ZERO_TOLERANCE = 1e-8

# Features are treated as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def forecast_store_revenue(
    model: SalesModel, year: int = 2024, history_years: int = 3
) -> DataFrame:
    """Forecast each store's monthly revenue in ``year`` from the preceding full years.

    The model has one intercept per calendar month plus a shared linear trend; months without sales
    count as 0. Every store has the same design matrix, so the solution is a fixed weighting of its
    revenues: the trend weights each year by its offset from the midpoint, and a month's forecast is
    its mean extrapolated along the trend. Integer weights keep it exact until the final division.
    """
    if history_years < 2:
        raise ValueError("a trend needs at least two years of history")
    first_year = year - history_years
    n = history_years
    monthly = model.store_totals(sale_year(), sale_month())
    history = monthly.where(F.col("year").between(first_year, year - 1))
    revenue = F.coalesce("revenue", F.lit(0))
    weight = 2 * (F.col("year") - first_year) - (n - 1)
    revenue_by_month = (
        F.when(F.col("month") == m + 1, revenue).otherwise(0)
        for m in range(MONTHS_PER_YEAR)
    )
    stores = history.groupBy(*STORE.key).agg(
        F.sum(revenue * weight).alias("tilt"),
        F.array(*map(F.sum, revenue_by_month)).alias("month_sums"),
    )
    store_months = stores.select(
        "*", F.posexplode("month_sums").alias("index", "month_sum")
    )
    weighted_revenue = F.col("tilt")
    trend = safe_divide(weighted_revenue, F.lit(2 * MONTHS_PER_YEAR * n * (n * n - 1)))
    forecast = safe_divide(
        F.col("month_sum") * 4 * (n - 1) + weighted_revenue, F.lit(4 * n * (n - 1))
    )
    return store_months.select(
        "store_name",
        F.col("store_city").alias("city"),
        (F.col("index") + 1).alias("month"),
        _zero_if_negligible(trend).alias("monthly_trend"),
        _zero_if_negligible(forecast).alias("forecast_revenue"),
    )


def sales_volume_regression(model: SalesModel) -> DataFrame:
    """Regress the log of a product's sale count on its rating, log review count and log price.

    Returns one row per term. The coefficients are null if there is no unique solution.
    """
    products = model.sold(
        PRODUCT, "product_price", "product_rating", "product_reviews"
    ).where("product_rating IS NOT NULL AND product_reviews >= 0 AND product_price > 0")
    observations = products.select(
        F.col("product_rating").cast("double").alias("rating"),
        F.log1p("product_reviews").alias("log_reviews"),
        F.log("product_price").alias("log_price"),
        F.log("orders").alias("log_sales"),
    )
    columns = observations.columns
    count, has_variance, means, covariances = observations.agg(
        F.count("*"),
        F.array(*(F.min(name) < F.max(name) for name in columns)),
        F.array(*map(F.avg, columns)),
        F.array(
            *(
                F.array(*(F.covar_pop(*sorted((x, y))) for y in columns))
                for x in columns
            )
        ),
    ).first()
    # Floating-point error can give a constant column small nonzero covariances.
    has_variance = np.array(has_variance, bool)
    covariances = np.where(
        np.outer(has_variance, has_variance), np.array(covariances, float), 0
    )
    coefficients, r_squared = _solve_least_squares(np.array(means, float), covariances)

    terms = ("intercept", *columns[:-1])
    term_structs = (
        F.struct(
            F.lit(term).alias("term"), F.lit(value).cast("double").alias("coefficient")
        )
        for term, value in zip(terms, coefficients)
    )
    return products.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*term_structs)),
        F.lit(count).cast("long").alias("product_count"),
        F.lit(r_squared).cast("double").alias("r_squared"),
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def _solve_least_squares(
    means: np.ndarray, covariances: np.ndarray
) -> tuple[list[float | None], float | None]:
    """Regress the last variable on the others; return the intercept and slopes, and R squared."""
    feature_cov = covariances[:-1, :-1]
    cross_cov = covariances[:-1, -1]
    target_var = covariances[-1, -1]
    feature_std = np.sqrt(np.diag(feature_cov))
    no_fit = [None] * len(means), None
    if not (feature_std > 0).all():
        return no_fit
    correlations = feature_cov / np.outer(feature_std, feature_std)
    if np.linalg.eigvalsh(correlations).min() < _COLLINEARITY_TOLERANCE:
        return no_fit
    slopes = np.linalg.solve(correlations, cross_cov / feature_std) / feature_std
    intercept = float(means[-1] - slopes @ means[:-1])
    return [intercept, *slopes.tolist()], (
        float(slopes @ cross_cov / target_var) if target_var else None
    )
