"""String expressions for blank values and their report labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels for a missing category, a missing country and a rolled-up column.
MISSING_CATEGORY_LABEL = "N/A"
MISSING_COUNTRY_LABEL = "Unknown"
ROLLUP_LABEL = "*"


def is_present(name: str) -> Column:
    """Check that the column is neither null nor ''. Whitespace-only values count as present."""
    return F.col(name).isNotNull() & (F.col(name) != "")


def blank_as_null(name: str) -> Column:
    """Replace empty strings with null, keeping the column name."""
    return F.when(F.col(name) != "", F.col(name)).alias(name)


def category_label(name: str = "product_category") -> Column:
    """Return the category's display label, using ``N/A`` for null or empty values."""
    return (
        F.when(is_present(name), F.col(name))
        .otherwise(MISSING_CATEGORY_LABEL)
        .alias("category_name")
    )


def country_label(name: str) -> Column:
    """Return the country's display label, using ``Unknown`` for null and leaving '' unchanged."""
    return F.coalesce(name, F.lit(MISSING_COUNTRY_LABEL)).alias("country")


def full_name(first: str, last: str) -> Column:
    """Join the first and last name with a space, which is kept even if either is missing."""
    return F.concat(
        F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))
    )


def normalize_text(name: str) -> Column:
    """Trim and lowercase the text so that variants of the same value match."""
    return F.lower(F.trim(name))
