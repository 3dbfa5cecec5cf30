"""Definitions of the incremental updates that can be applied from a feed batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.incremental import customers, periods, prices, products, star
from tillhouse.plans import tables
from tillhouse.plans.amendment import publish_totals_and_reports
from tillhouse.plans.rebuild import rebuild_tables
from tillhouse.storage.warehouse import Table, Warehouse

UpdateStep = Callable[[Warehouse, DataFrame], None]


@dataclass(frozen=True)
class IncrementalUpdate:
    """Target tables with their initial load from staging (``start``) and batch update (``apply``).

    If a star schema holds the same data, ``follow`` syncs it so that query results are consistent.
    """

    tables: tuple[Table, ...]
    start: UpdateStep
    apply: UpdateStep
    follow: UpdateStep | None = None

    def run(
        self,
        warehouse: Warehouse,
        load_staged: Callable[[], DataFrame],
        feed: DataFrame,
    ) -> None:
        """Apply a batch. Staged rows are loaded only if the tables do not exist yet."""
        if not warehouse.has(*self.tables):
            self.start(warehouse, load_staged())
        self.apply(warehouse, feed)
        if self.follow and warehouse.has(*tables.STAR):
            self.follow(warehouse, feed)


def _make_star_update(apply: UpdateStep, *targets: Table) -> IncrementalUpdate:
    return IncrementalUpdate(
        targets,
        lambda warehouse, staged: rebuild_tables(warehouse, staged, *targets),
        apply,
    )


def _append_sales_and_refresh_reports(warehouse: Warehouse, feed: DataFrame) -> None:
    if not warehouse.has(*tables.REPORTS):
        publish_totals_and_reports(warehouse)
    star.append_sales(warehouse, feed)


STORES = _make_star_update(star.add_stores, tables.DIM_STORE)
SALES = _make_star_update(star.append_sales, tables.FACT_SALES)
WHOLE_STAR = _make_star_update(star.append_sales, *tables.STAR)
STAR_AND_REPORTS = _make_star_update(_append_sales_and_refresh_reports, *tables.STAR)

CUSTOMERS = IncrementalUpdate(
    (customers.CUSTOMER_RECORDS,),
    customers.store_customers,
    customers.merge_customers,
    customers.revise_dimension,
)
PRODUCTS = IncrementalUpdate(
    (products.PRODUCT_FIGURES,),
    products.store_products,
    products.upsert_products,
    products.revise_dimension,
)
TIME_REPORT = IncrementalUpdate(
    (periods.TIME_REPORT,),
    periods.store_time_report,
    periods.add_late_sales,
    star.append_sales,
)
PRICES = IncrementalUpdate(
    (prices.PRICE_HISTORY,), prices.store_price_history, prices.merge_prices
)

# Updates for the ``live`` layer. Several can modify the reports, so they must run sequentially.
LIVE_UPDATES = (CUSTOMERS, PRODUCTS, TIME_REPORT, PRICES)
