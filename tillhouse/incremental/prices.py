"""Product price history with validity dates, as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.parsing import typed
from tillhouse.functions.rows import evaluate_once
from tillhouse.incremental.messages import deduplicate_new_messages
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.lookup import Dimension, has_hot_key
from tillhouse.plans.entities import is_known, extract_sales
from tillhouse.storage.warehouse import Table, Warehouse

PRICE_HISTORY = Table("live", "price_history", key=("product_id",))
# Sale counts (votes) per product, day and price. A late-arriving sale can change a day's modal
# price and so split or merge versions, which cannot be derived from the history alone. Rows are
# sorted by product, so that a batch reads only the key ranges around its own products.
PRICE_VOTES = Table("live", "price_votes")

_VOTE_COLUMNS = ("product_id", "sale_date", "price")


def store_price_history(warehouse: Warehouse, staged: DataFrame) -> None:
    """Initialize the price history from the staged sales."""
    votes = (
        _extract_valid_prices(staged)
        .groupBy(*_VOTE_COLUMNS)
        .agg(F.count("*").alias("votes"))
    )
    votes_part = warehouse.write(PRICE_VOTES, votes.orderBy(*_VOTE_COLUMNS))
    versions = build_price_versions(warehouse.scan(votes_part), tallied=True)
    history_part = warehouse.write(PRICE_HISTORY, versions)
    warehouse.publish(replace=[votes_part, history_part])


def merge_prices(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append votes from new messages, and recompute versions for the affected products only."""
    messages = deduplicate_new_messages(
        _extract_valid_prices(feed, "message_id"), warehouse.read_added(PRICE_VOTES)
    )
    one_vote = F.lit(1).cast("long").alias("votes")
    sorted_votes = messages.select(*_VOTE_COLUMNS, one_vote, "message_id").orderBy(
        *_VOTE_COLUMNS, "message_id"
    )
    votes_part = warehouse.write(PRICE_VOTES, sorted_votes)
    affected_products = Dimension.of(
        warehouse.scan(votes_part).select("product_id").distinct()
    )
    votes = warehouse.scan(*warehouse.parts(PRICE_VOTES), votes_part)
    candidate_votes = affected_products.rows_near(votes, "product_id")
    versions = build_price_versions(
        affected_products.rows_among(votes, "product_id"), keys_from=candidate_votes
    )
    warehouse.add(votes_part, warehouse.write(PRICE_HISTORY, versions))


def build_price_versions(
    votes: DataFrame, keys_from: DataFrame | None = None, tallied: bool = False
) -> DataFrame:
    """Build one version for each date range in which a product's daily modal price is unchanged.

    Ties resolve to the lowest price. ``valid_to`` is exclusive: the first day of the next version.
    Set ``tallied`` if ``votes`` is already aggregated to one row per product, day and price.

    The vote totals, daily prices and versions share one shuffle by product. To limit skew, a
    product with too many votes for one task is pre-aggregated to one price per day. These hot keys
    are detected in ``keys_from`` if it is given, as in ``join_dimension``.
    """
    is_hot = has_hot_key(votes if keys_from is None else keys_from, ["product_id"])
    hot_prices = _daily_modal_prices(
        votes.where(is_hot).groupBy(*_VOTE_COLUMNS).agg(F.sum("votes").alias("votes"))
    )
    partitioned = (
        votes.where(~is_hot)
        .select(hot_prices.columns)
        .union(hot_prices)
        .repartition("product_id")
    )
    if not tallied:
        # A window needs one sort, whereas a groupBy would hold two hash tables in the same task.
        partitioned = partitioned.withColumn(
            "votes", F.sum("votes").over(Window.partitionBy(*_VOTE_COLUMNS))
        )
    daily_prices = _daily_modal_prices(partitioned)
    product_window = Window.partitionBy("product_id").orderBy("sale_date")
    with_previous_price = daily_prices.withColumn(
        "price_before", F.lag("price").over(product_window)
    )
    return with_previous_price.where(
        ~F.col("price").eqNullSafe(F.col("price_before"))
    ).select(
        "product_id",
        F.row_number().over(product_window).alias("version"),
        "price",
        F.col("sale_date").alias("valid_from"),
        F.lead("sale_date").over(product_window).alias("valid_to"),
    )


def _daily_modal_prices(vote_counts: DataFrame) -> DataFrame:
    with_sort_key = vote_counts.withColumn("unpopularity", -F.col("votes"))
    daily_prices = first_row_per_key(
        with_sort_key, ["product_id", "sale_date"], ["unpopularity", "price"]
    )
    return daily_prices.drop("unpopularity")


def _extract_valid_prices(raw: DataFrame, *extra_columns: str) -> DataFrame:
    sales = extract_sales(raw, *extra_columns, "product_price")
    prices = sales.select(
        *extra_columns,
        "product_id",
        "sale_date",
        evaluate_once(typed("product_price"), "price")
    )
    return prices.where(is_known("product_id") & F.col("price").isNotNull())
