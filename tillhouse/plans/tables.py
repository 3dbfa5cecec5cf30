"""Table definitions for a full build, grouped by layer."""

from tillhouse.schema import SOURCE_A, SOURCE_B
from tillhouse.storage.warehouse import Table

STAGING = {
    SOURCE_A: Table("staging", "staging_a"),
    SOURCE_B: Table("staging", "staging_b"),
}
# Raw export rows from streaming ingestion.
ARRIVED_ROWS = Table("staging", "arrived_rows")
TYPED_SOURCE = Table("staging", "typed_source")

DIM_PET_TYPE = Table("star", "dim_pet_type")
DIM_SELLER = Table("star", "dim_seller")
DIM_CUSTOMER = Table("star", "dim_customer")
DIM_CATEGORY = Table("star", "dim_product_category")
DIM_SUPPLIER = Table("star", "dim_supplier")
DIM_STORE = Table("star", "dim_store")
DIM_DATE = Table("star", "dim_date")
DIM_PRODUCT = Table("star", "dim_product")
FACT_SALES = Table("star", "fact_sales")

SALES_BY_PRODUCT = Table("reports", "mart_sales_by_product")
SALES_BY_CUSTOMER = Table("reports", "mart_sales_by_customer")
CUSTOMERS_BY_COUNTRY = Table("reports", "mart_customers_by_country")
SALES_BY_TIME = Table("reports", "mart_sales_by_time")
SALES_BY_STORE = Table("reports", "mart_sales_by_store")
SALES_BY_SUPPLIER = Table("reports", "mart_sales_by_supplier")
SUPPLIERS_BY_COUNTRY = Table("reports", "mart_suppliers_by_country")
PRODUCT_QUALITY = Table("reports", "mart_product_quality")

DIMENSIONS = (
    DIM_PET_TYPE,
    DIM_SELLER,
    DIM_CUSTOMER,
    DIM_CATEGORY,
    DIM_SUPPLIER,
    DIM_STORE,
    DIM_DATE,
    DIM_PRODUCT,
)
STAR = (*DIMENSIONS, FACT_SALES)
REPORTS = (
    SALES_BY_PRODUCT,
    SALES_BY_CUSTOMER,
    CUSTOMERS_BY_COUNTRY,
    SALES_BY_TIME,
    SALES_BY_STORE,
    SALES_BY_SUPPLIER,
    SUPPLIERS_BY_COUNTRY,
    PRODUCT_QUALITY,
)
DERIVED_TABLES = (TYPED_SOURCE, *STAR, *REPORTS)

# State that lets incremental loads avoid rescanning the fact table: the applied messages, and
# exact totals at the grain of each report family. Dropped when the fact table is rebuilt.
APPLIED_MESSAGES = Table("live", "applied_messages")
SALES_TOTALS = {
    grain: Table("live", f"{grain}_totals")
    for grain in ("product", "customer", "store", "month")
}
