"""Update a published star schema and refresh its reports in the same release.

Every report is derived from exact, additive totals by product, customer, store and month. These
are aggregated from the fact table once and then stored, so an incremental update reads only the new
sales, the totals and the dimensions, without rescanning historical sales.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.plans import marts
from tillhouse.plans.entities import CUSTOMER, PRODUCT, STORE, Entity
from tillhouse.plans.model import MEASURES, StoredModel, sum_columns
from tillhouse.plans.tables import FACT_SALES, REPORTS, SALES_TOTALS, STAR
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Part, Table, Warehouse

_ENTITIES = {entity.name: entity for entity in (PRODUCT, CUSTOMER, STORE)}


class PreaggregatedModel(StoredModel):
    """A star schema model backed by precomputed totals, keyed by grain."""

    def __init__(
        self, read: Callable[[Table], DataFrame], totals: Mapping[str, DataFrame]
    ):
        super().__init__(read)
        self._totals = totals

    def totals(self, entity: Entity) -> DataFrame:
        return self._totals[entity.name]

    def month_totals(self) -> DataFrame:
        return self._totals["month"]


def publish_totals_and_reports(warehouse: Warehouse) -> None:
    """Aggregate the published fact table, then publish the totals and their derived reports."""
    totals_parts = _write_totals(warehouse, StoredModel(warehouse.read), on_top=False)
    warehouse.publish(
        replace=[*totals_parts, *_written_reports(warehouse, (), totals_parts)]
    )


def amend_star(
    warehouse: Warehouse, add: Sequence[Part] = (), replace: Sequence[Part] = ()
) -> None:
    """Publish star schema parts and, if the warehouse has reports, refresh them in that release.

    Parts of other tables may be included. If nothing changes, no release is created.
    """
    add, replace = list(filter(warehouse.is_changed_by, add)), list(replace)
    if not (add or replace):
        return
    if not warehouse.has(*STAR, *REPORTS):
        warehouse.publish(replace, add, withdraw=(*REPORTS, *SALES_TOTALS.values()))
        return

    new_sales = [part for part in add if part.table == FACT_SALES]
    if not warehouse.has(*SALES_TOTALS.values()) or FACT_SALES in (
        p.table for p in replace
    ):
        full_model = StoredModel(
            partial(_preview_amended_table, warehouse, add, replace)
        )
        replace += _write_totals(warehouse, full_model, on_top=False)
    elif new_sales:
        incremental_model = StoredModel(
            partial(_preview_amended_table, warehouse, add, replace + new_sales)
        )
        replace += _write_totals(warehouse, incremental_model, on_top=True)
    warehouse.publish([*replace, *_written_reports(warehouse, add, replace)], add)


def _preview_amended_table(
    warehouse: Warehouse, add: Sequence[Part], replace: Sequence[Part], table: Table
) -> DataFrame:
    """Read a table as it will be once the pending parts are published."""
    if replacement_parts := [part for part in replace if part.table == table]:
        return warehouse.scan(*replacement_parts)
    return warehouse.scan(
        *warehouse.parts(table), *(part for part in add if part.table == table)
    )


def _write_totals(warehouse: Warehouse, model: StoredModel, on_top: bool) -> list[Part]:
    """Write the model's totals as unpublished parts, adding the published totals if ``on_top``."""

    def write_grain_totals(grain: str, table: Table) -> Part:
        totals_df = (
            model.totals(_ENTITIES[grain])
            if grain in _ENTITIES
            else model.month_totals()
        )
        if on_top:
            group_keys = [name for name in totals_df.columns if name not in MEASURES]
            union_df = totals_df.unionByName(warehouse.read(table))
            totals_df = (
                union_df.groupBy(group_keys)
                .agg(*sum_columns(*MEASURES))
                .to(union_df.schema)
            )
        return warehouse.write(table, totals_df)

    return run_concurrently(
        warehouse.spark,
        *(partial(write_grain_totals, *item) for item in SALES_TOTALS.items()),
    )


def _written_reports(
    warehouse: Warehouse, add: Sequence[Part], replace: Sequence[Part]
) -> list[Part]:
    read = partial(_preview_amended_table, warehouse, add, replace)
    model = PreaggregatedModel(
        read, {grain: read(table) for grain, table in SALES_TOTALS.items()}
    )
    return marts.build_all(model, warehouse.write)
