"""The data model shared by all reports and analyses: sales and the entities they reference.

``StoredModel`` reads from a built star schema. ``StagedModel`` derives the same data from the
staged rows, computing only what a query needs: monthly revenue reads two columns and builds no
dimension. Both return the same results, so each report is implemented once.

Attributes keep their raw column names (``customer_country``, ``product_rating``) and are typed.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import sale_month, sale_year
from tillhouse.functions.text import blank_as_null
from tillhouse.operators.lookup import Dimension, join_calendar
from tillhouse.operators.ordering import with_row_number
from tillhouse.plans import tables
from tillhouse.plans.entities import (
    CUSTOMER,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
    Entity,
    extract_sales,
)
from tillhouse.sources.tables import read_all_staging
from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.warehouse import Table, Warehouse

MEASURES = ("orders", "priced_orders", "revenue", "units")


def sale_measures() -> list[Column]:
    """Return the aggregates for ``MEASURES``. All are additive, and averages derive from them."""
    return [
        F.count("*").alias("orders"),
        F.count("total_price").alias("priced_orders"),
        F.sum("total_price").alias("revenue"),
        F.sum("quantity").alias("units"),
    ]


def aggregate_by_month(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales into ``MEASURES`` by ``year`` and ``month``."""
    return sales_df.groupBy(sale_year(), sale_month()).agg(*sale_measures())


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, preserving its name, to roll totals up to a coarser grain."""
    return [F.sum(name).alias(name) for name in names]


class SalesModel(ABC):
    """Sales, and the first-row attributes of their customers, sellers, products and stores."""

    def __init__(self) -> None:
        self._kept: dict[Entity, DataFrame] = {}

    @property
    @abstractmethod
    def sales(self) -> DataFrame:
        """One row per sale.

        Includes ``sale_date``, ``quantity``, ``total_price``, the three natural keys (0 if unknown)
        and the store key, whose first column is null for a sale without a store.
        """

    @abstractmethod
    def inputs(self) -> list[DataFrame]:
        """Return the stored tables that the model reads."""

    @abstractmethod
    def key(self, entity: Entity) -> list[str]:
        """Return this model's join key columns for an entity."""

    @abstractmethod
    def describe(self, entity: Entity, *columns: str) -> DataFrame:
        """Return one row per entity, with its key and ``columns``.

        Stores and suppliers expose their id, name and city. Products expose their supplier key.
        A blank pet type, category or supplier name becomes null, as it matches no dimension row.
        """

    def totals(self, entity: Entity) -> DataFrame:
        """Aggregate sales into ``MEASURES`` by entity key.

        Reports pre-aggregate before joining to dimensions, which reduces a hot key to a single row.
        """
        return self.sales.groupBy(self.key(entity)).agg(*sale_measures())

    def month_totals(self) -> DataFrame:
        """Return the ``MEASURES`` for each ``year`` and ``month`` with a sale."""
        return aggregate_by_month(self.sales)

    def sold(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the totals and ``columns`` of each entity that has a sale."""
        join_keys = self.key(entity)
        cached_df = self._kept.get(entity)
        if cached_df is not None and set(columns) <= set(cached_df.columns):
            return cached_df.select(*dict.fromkeys((*join_keys, *MEASURES, *columns)))
        return self.totals(entity).join(self.describe(entity, *columns), join_keys)

    def named(self, entity: Entity, totals_df: DataFrame) -> DataFrame:
        """Return store or supplier totals with name and city, dropping rows with no entity."""
        join_keys = self.key(entity)
        if tuple(join_keys) == entity.key:
            return totals_df.dropna(subset=join_keys)
        return totals_df.join(self.describe(entity, *entity.key), join_keys)

    def store_totals(self, *period_columns: Column | str) -> DataFrame:
        """Aggregate sales into ``MEASURES`` by store (name and city) and calendar period."""
        totals_df = self.sales.groupBy(*self.key(STORE), *period_columns).agg(
            *sale_measures()
        )
        return self.named(STORE, totals_df)

    def keep_sold(self, entity: Entity, *columns: str) -> None:
        """Checkpoint the result of ``sold`` for reuse by later calls that need no other columns."""
        self._kept[entity] = checkpoint(self.sold(entity, *columns))


class StagedModel(SalesModel):
    """Sales model backed by raw staged rows and joined on natural keys."""

    _LINKS = ("customer_pet_type", "product_category", "supplier_name")

    def __init__(self, staged: DataFrame):
        super().__init__()
        self._staged = staged

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "StagedModel":
        """Create a model from both staging tables in ``data_dir``."""
        return cls(read_all_staging(spark, data_dir))

    @cached_property
    def sales(self) -> DataFrame:
        return extract_sales(self._staged)

    def inputs(self) -> list[DataFrame]:
        return [self._staged]

    def key(self, entity: Entity) -> list[str]:
        return list(entity.key)

    def describe(self, entity: Entity, *columns: str) -> DataFrame:
        attributes = [name for name in columns if name in entity.details]
        members_df = entity.first_rows(self._staged, *attributes).withColumns(
            {name: blank_as_null(name) for name in attributes if name in self._LINKS}
        )
        surrogate_key = f"{entity.name}_id"
        if surrogate_key in columns and surrogate_key not in entity.key:
            members_df = with_row_number(members_df, surrogate_key, entity.key)
            members_df = members_df.withColumn(
                surrogate_key, F.col(surrogate_key).cast("int")
            )
        return members_df.select(*dict.fromkeys((*entity.key, *columns)))


class StoredModel(SalesModel):
    """Sales model backed by a star schema, loaded with a reader such as ``Warehouse.read``."""

    _DIMENSIONS = {
        CUSTOMER: tables.DIM_CUSTOMER,
        SELLER: tables.DIM_SELLER,
        PRODUCT: tables.DIM_PRODUCT,
        STORE: tables.DIM_STORE,
        SUPPLIER: tables.DIM_SUPPLIER,
    }
    # Attributes stored in outrigger dimensions, mapped to (table, join key, source column).
    _LINKS = {
        "customer_pet_type": (tables.DIM_PET_TYPE, "pet_type_id", "pet_type"),
        "product_category": (tables.DIM_CATEGORY, "category_id", "category_name"),
    }

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        super().__init__()
        self._star = {table: read_table(table) for table in tables.STAR}

    @cached_property
    def sales(self) -> DataFrame:
        # Grouping tells the optimizer that date ids are unique, so it can eliminate the broadcast
        # join from any query that does not use the date.
        dates = self._star[tables.DIM_DATE].groupBy("date_id")
        dates = dates.agg(F.max("full_date").alias("sale_date"))
        joined_df = join_calendar(self._star[tables.FACT_SALES], dates, "date_id")
        foreign_keys = ("customer_id", "seller_id", "product_id", "store_id")
        return joined_df.select("sale_date", *foreign_keys, "quantity", "total_price")

    def inputs(self) -> list[DataFrame]:
        return list(self._star.values())

    def totals(self, entity: Entity) -> DataFrame:
        return (
            self._star[tables.FACT_SALES]
            .groupBy(self.key(entity))
            .agg(*sale_measures())
        )

    def key(self, entity: Entity) -> list[str]:
        return [f"{entity.name}_id"]

    def describe(self, entity: Entity, *columns: str) -> DataFrame:
        dimension_df = self._star[self._DIMENSIONS[entity]]
        members_df = dimension_df.toDF(
            *(
                name if name.endswith("_id") else f"{entity.name}_{name}"
                for name in dimension_df.columns
            )
        )
        for name in self._LINKS.keys() & columns:
            table, join_key, source_column = self._LINKS[name]
            lookup_df = self._star[table].select(
                join_key, F.col(source_column).alias(name)
            )
            members_df = Dimension.stored(lookup_df).attach_to(members_df, [join_key])
        return members_df.select(*dict.fromkeys((*self.key(entity), *columns)))


def open_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> SalesModel:
    """Open the star schema in ``warehouse_dir`` if set, else the staging tables in ``data_dir``."""
    if warehouse_dir:
        return StoredModel(Warehouse(spark, warehouse_dir).read)
    return StagedModel.read(spark, data_dir)
