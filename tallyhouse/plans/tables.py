"""Model definitions for the seven warehouse tables: their dependencies and build logic."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import utc_now
from tallyhouse.plans import gold, silver
from tallyhouse.session import background_jobs
from tallyhouse.sources.feeds import POS, WEB, Feed
from tallyhouse.sources.layouts import bulk_by_period
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

CONFORMED_SALES = "conformed_sales"
FACT = "fct_sales"
CUSTOMERS = "dim_customers"
PRODUCTS = "dim_products"
DAILY_MART = "daily_channel_performance"

Reader = Callable[[str], DataFrame]


class BuildContext:
    """Shared inputs for a build: the feeds, the as-of time and a reader for upstream tables."""

    def __init__(
        self,
        feeds: Mapping[Feed, DataFrame],
        as_of: datetime,
        read: Reader,
        scratch: Scratch,
    ) -> None:
        self.feeds = feeds
        self.as_of = as_of
        self.read = read
        self.scratch = scratch
        self._shared_ids: DataFrame | None = None
        self._finding = Lock()

    def shared_ids(self) -> DataFrame:
        """Return the order ids present in both channels, computed once for both dimensions."""
        with self._finding:
            if self._shared_ids is None:
                shared_ids_df = gold.find_shared_order_ids(self.read(CONFORMED_SALES))
                self._shared_ids = self.scratch.checkpoint(shared_ids_df)
        return self._shared_ids


@dataclass(frozen=True)
class Model:
    """The definition of one materialized table."""

    name: str
    needs: tuple[str, ...]
    compute: Callable[[BuildContext], DataFrame]
    revenue_column: str = "total_amount"
    units_column: str = "quantity"
    partition_date: str | None = None

    def stage(self, warehouse: Warehouse, context: BuildContext) -> Table:
        """Compute the table and stage the result as its next version."""
        layout = self.partition_date and bulk_by_period(
            warehouse.spark, self.partition_date
        )
        return warehouse.stage(self.name, self.compute(context), layout)


def _silver_model(feed: Feed) -> Model:
    def compute(context: BuildContext) -> DataFrame:
        return silver.build_silver_sales(
            context.feeds[feed], feed, context.as_of, context.scratch
        )

    return Model(feed.silver_table, (), compute)


def _derived_model(
    name: str, transform: Callable[..., DataFrame], *dependencies: str, **options: str
) -> Model:
    return Model(
        name,
        dependencies,
        lambda context: transform(*map(context.read, dependencies)),
        **options,
    )


def _dimension_model(
    name: str, transform: Callable[..., DataFrame], **options: str
) -> Model:
    def compute(context: BuildContext) -> DataFrame:
        return transform(context.read(CONFORMED_SALES), context.shared_ids())

    return Model(name, (CONFORMED_SALES,), compute, **options)


_CUSTOMER_METRIC_COLUMNS = {
    "revenue_column": "lifetime_spend",
    "units_column": "total_units_purchased",
}
_SALES_METRIC_COLUMNS = {
    "revenue_column": "total_revenue",
    "units_column": "total_units_sold",
}

# Topologically ordered: each model comes after its dependencies.
MODELS = {
    model.name: model
    for model in (
        _silver_model(WEB),
        _silver_model(POS),
        _derived_model(
            CONFORMED_SALES, silver.conformed_sales, WEB.silver_table, POS.silver_table
        ),
        _dimension_model(CUSTOMERS, gold.dim_customers, **_CUSTOMER_METRIC_COLUMNS),
        _dimension_model(PRODUCTS, gold.dim_products, **_SALES_METRIC_COLUMNS),
        _derived_model(
            FACT, gold.fct_sales, CONFORMED_SALES, partition_date="order_date"
        ),
        _derived_model(
            DAILY_MART, gold.daily_channel_performance, FACT, **_SALES_METRIC_COLUMNS
        ),
    )
}


def store_tables(
    warehouse: Warehouse,
    feeds: Mapping[Feed, DataFrame],
    as_of: datetime,
    table_names: Collection[str] = tuple(MODELS),
) -> None:
    """Build and publish the given tables without running data quality checks.

    Upstream tables not in ``table_names`` are computed on demand and not materialized.
    """
    if unknown_tables := set(table_names) - set(MODELS):
        raise ValueError(
            f"not tables of the warehouse: {', '.join(sorted(unknown_tables))}"
        )
    futures: dict[str, Future] = {}

    def read(name: str) -> DataFrame:
        if name not in table_names:
            return MODELS[name].compute(context)
        futures[name].result()
        return warehouse.read(name)

    def publish(model: Model) -> None:
        warehouse.commit({model.name: model.stage(warehouse, context)})

    with Scratch(warehouse.spark) as scratch, background_jobs(
        warehouse.spark, len(table_names)
    ) as submit:
        context = BuildContext(feeds, as_of, read, scratch)
        for name, model in MODELS.items():
            if name in table_names:
                futures[name] = submit(publish, model)
    for future in futures.values():
        future.result()


def stage_from_silver(
    warehouse: Warehouse, silver_tables: Mapping[str, DataFrame]
) -> dict[str, Table]:
    """Stage the two given silver tables and the five downstream tables without committing."""
    spark = warehouse.spark
    futures: dict[str, Future[Table]] = {}
    with Scratch(spark) as scratch, background_jobs(spark, len(MODELS)) as submit:
        context = BuildContext(
            {}, utc_now(), lambda name: futures[name].result().read(), scratch
        )
        for name, model in MODELS.items():
            if model.needs:
                futures[name] = submit(model.stage, warehouse, context)
            else:
                futures[name] = submit(warehouse.stage, name, silver_tables[name])
    return {name: future.result() for name, future in futures.items()}
