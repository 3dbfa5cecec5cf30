"""Safe parsing: well-formed strings are cast to typed values, and anything else becomes null.

Each cast is guarded by a regex. Spark's casts are more permissive than the sources (for example,
they accept tabs as padding), and a failed cast costs an exception while a failed match does not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six exact decimal places, and magnitudes below 10^12.
DECIMAL_TYPE = "DECIMAL(18, 6)"

_INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
_MANTISSA_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"^ *+[+-]?+{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,5}})?+ *+\z"
# Zero with any exponent, or any value with a huge negative one: both are 0, but overflow a cast.
_ZERO_OR_UNDERFLOW_PATTERN = rf"^ *+[+-]?+(?:(?=[0.]++[eE]){_MANTISSA_PATTERN}[eE][+-]?[0-9]++|{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{6,}}) *+\z"
_DATE_FORMAT_PATTERN = r"^ *+[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *+\z"
_DATE_PATTERN = r"^ *+[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *+\z"


def to_integer(name: str) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits."""
    return F.expr(
        f"CASE WHEN {name} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({name} AS INT) END"
    )


def to_number(name: str) -> Column:
    """Parse a decimal with optional sign, point and exponent, rounding ties away from zero."""
    number_sql = f"CASE WHEN {name} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({name} AS {DECIMAL_TYPE}) END"
    zero_sql = f"CASE WHEN {name} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}' THEN CAST(0 AS {DECIMAL_TYPE}) END"
    return F.expr(f"coalesce({number_sql}, {zero_sql})")


def matches_date_format(name: str) -> Column:
    """Check whether the string is in month/day/year format, even if the date is invalid."""
    return F.col(name).rlike(_DATE_FORMAT_PATTERN)


def to_date(name: str) -> Column:
    """Parse a Gregorian date in M/d/yyyy format, in year 1 or later.

    The string is reordered for a plain cast, which is faster than a date pattern and does not
    depend on the session's time parser policy.
    """
    year_sql = f"rtrim(substring_index({name}, '/', -1))"
    month_day_sql = f"replace(ltrim(substring_index({name}, '/', 2)), '/', '-')"
    date_sql = f"try_cast(concat_ws('-', {year_sql}, {month_day_sql}) AS DATE)"
    return F.expr(f"CASE WHEN {name} RLIKE r'{_DATE_PATTERN}' THEN {date_sql} END")


# The parser for each raw column that holds a typed value.
PARSERS = {
    "sale_customer_id": to_integer,
    "sale_seller_id": to_integer,
    "sale_product_id": to_integer,
    "customer_age": to_integer,
    "sale_quantity": to_integer,
    "product_reviews": to_integer,
    "product_price": to_number,
    "sale_total_price": to_number,
    "product_rating": to_number,
    "sale_date": to_date,
}

# The second columns of composite keys. Null becomes '' so that both sources join consistently.
_NON_NULL_COLUMNS = ("pet_category", "store_city", "supplier_city")


def typed(name: str) -> Column:
    """Convert the raw column ``name`` to its warehouse representation, keeping its name."""
    if name in PARSERS:
        return PARSERS[name](name).alias(name)
    if name in _NON_NULL_COLUMNS:
        return F.coalesce(name, F.lit("")).alias(name)
    return F.col(name)
