"""Money arithmetic. Amounts stay decimal until output, so summation order never affects totals."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places, with ties away from zero."""
    return F.round(amount, 2)


def mean_to_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents, with ties away from zero; null if ``count`` is 0.

    Integer division avoids double rounding. Decimal division would round once before the final
    rounding, giving the wrong result for means just below a half-cent boundary.
    """
    cents = F.call_function("div", F.abs(total) * 200 + count, count * 2)
    signed_cents = F.when(total < 0, -cents).otherwise(cents)
    return F.when(
        count > 0, signed_cents.cast(DecimalType(15, 0)) * F.lit(Decimal("0.01"))
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Use only as the final step of a job."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
