"""Base DataFrames shared by most queries, derived lazily from the raw tables in an input directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.jobs.loading import load_table
from quotemill.jobs.star import rebuild_star
from quotemill.operators import dimensions, facts
from quotemill.operators.macro import compute_indicator_levels
from quotemill.operators.performance import with_daily_return
from quotemill.session import run_concurrently
from quotemill.settings import DEFAULT_DATE_RANGE, DateRange
from quotemill.sources.inputs import InputFolder
from quotemill.sources.warehouse import Warehouse


class MarketData(InputFolder):
    """An input directory with the star schema transformations applied for the date range ``days``."""

    def __init__(
        self, spark: SparkSession, path: str, days: DateRange = DEFAULT_DATE_RANGE
    ) -> None:
        super().__init__(spark, path)
        self.days = days.fixed()

    @cached_property
    def roster(self) -> DataFrame:
        """The stored roster."""
        return self.read(schemas.RAW_UNIVERSE)

    @cached_property
    def raw_prices(self) -> DataFrame:
        """All collected bars."""
        return self.read(schemas.RAW_DAILY_PRICE)

    @cached_property
    def raw_indicators(self) -> DataFrame:
        """All collected observations."""
        return self.read(schemas.RAW_ECONOMIC_INDICATOR)

    @cached_property
    def catalog(self) -> DataFrame:
        """The manually maintained indicator catalog."""
        return self.read(schemas.INDICATOR_CATALOG)

    @cached_property
    def symbols(self) -> DataFrame:
        """The symbol dimension."""
        return dimensions.build_symbol_dimension(self.roster)

    @cached_property
    def indicators(self) -> DataFrame:
        """The indicator dimension."""
        return dimensions.build_indicator_dimension(self.catalog)

    @cached_property
    def bars(self) -> DataFrame:
        """The latest bar per roster ticker and date."""
        return facts.listed_bars(self.raw_prices, self.symbols, self.days)

    @cached_property
    def prices(self) -> DataFrame:
        """The price of the latest bar per roster ticker and date. The scan is pruned to five raw columns."""
        bars = facts.listed_bars(
            self.raw_prices, self.symbols, self.days, facts.PRICE_MEASURES
        )
        return bars.select("ticker", "full_date", "price")

    @cached_property
    def returns(self) -> DataFrame:
        """The prices with their daily returns."""
        return with_daily_return(self.prices)

    @cached_property
    def observations(self) -> DataFrame:
        """The latest value per catalog indicator and date."""
        return facts.listed_observations(
            self.raw_indicators, self.indicators, self.days
        )

    @cached_property
    def levels(self) -> DataFrame:
        """Weekday observations, forward-filled to every weekday."""
        return compute_indicator_levels(self.observations, self.days.end)

    def warehouse_with_symbols(self) -> Warehouse:
        """A new warehouse that holds the symbol dimension."""
        warehouse = Warehouse.scratch(self.spark)
        warehouse.replace(schemas.DIM_SYMBOL, self.symbols)
        return warehouse

    def warehouse_with_indicators(self) -> Warehouse:
        """Create a scratch warehouse containing the indicator dimension."""
        warehouse = Warehouse.scratch(self.spark)
        warehouse.replace(schemas.DIM_INDICATOR, self.indicators)
        return warehouse

    def warehouse_with_raw_tables(self) -> Warehouse:
        """Create a scratch warehouse containing the three raw tables."""
        return self._new_warehouse(self._load_raw_tables)

    def warehouse_with_star(self) -> Warehouse:
        """Create a scratch warehouse containing the star schema and its published marts."""
        return self._new_warehouse(self._build_star)

    def filled_warehouse(self) -> Warehouse:
        """Create a scratch warehouse containing both the raw tables and the star schema."""
        return self._new_warehouse(self._load_raw_tables, self._build_star)

    def _new_warehouse(self, *loaders: Callable[[Warehouse], None]) -> Warehouse:
        warehouse = Warehouse.scratch(self.spark)
        run_concurrently(self.spark, [partial(loader, warehouse) for loader in loaders])
        return warehouse

    def _load_raw_tables(self, warehouse: Warehouse) -> None:
        load_tasks = [
            partial(load_table, warehouse, table, self.read(table))
            for table in schemas.RAW_TABLES
        ]
        for result in run_concurrently(self.spark, load_tasks):
            result.raise_on_failure()

    def _build_star(self, warehouse: Warehouse) -> None:
        rebuild_star(warehouse, self.catalog, self.days, raw=self)
