"""The three steps downstream of Bronze. Each overwrites its dates and validates them before recording the build."""

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from ordermill.dates import Dates
from ordermill.jobs import transform
from ordermill.plans import gold, silver
from ordermill.plans.bronze import Snapshot
from ordermill.quality import assertions
from ordermill.session import cached, run_concurrently
from ordermill.storage.warehouse import Warehouse

TRANSFORMS = ("silver", "facts", "dimensions")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Build:
    """Builds ``dates`` from the ``snapshot`` of ``loads`` (one per date), enforcing assertions if ``checked``."""

    warehouse: Warehouse
    dates: Dates
    loads: DataFrame
    snapshot: Snapshot
    checked: bool = True

    @classmethod
    def of_loads(
        cls,
        warehouse: Warehouse,
        loads: DataFrame,
        catalog: DataFrame | None = None,
        checked: bool = True,
    ) -> "Build":
        """Create a build from the given committed loads. ``catalog`` defaults to the current catalog."""
        dates = Dates.found_in(loads, "_business_date")
        return cls(
            warehouse,
            dates,
            loads,
            warehouse.bronze(dates).snapshot(loads, catalog),
            checked,
        )

    def run(self, step: str = "all") -> None:
        """Run one step, or all in order. A full run validates Bronze once and avoids rereading written partitions."""
        self.warehouse.publish_tables()
        validation = facts = None
        with ExitStack() as cache_stack:
            if step in ("silver", "all"):
                with logged("silver", self.dates):
                    validation = silver.validate_all(
                        self.snapshot,
                        keep=lambda df: cache_stack.enter_context(cached(df)),
                    )
                    self._silver(validation)
            if step in ("facts", "all"):
                with logged("facts", self.dates):
                    facts = self._facts(validation)
            if step in ("dimensions", "all"):
                with logged("dimensions", self.dates):
                    self._dimensions(
                        self.warehouse.facts.read(self.dates)
                        if facts is None
                        else facts
                    )

    def _silver(self, validation: silver.ValidationResults) -> None:
        warehouse = self.warehouse
        orders = silver.ORDER.accepted(validation.orders)
        tables = {
            assertions.SILVER_ORDERS: orders,
            assertions.SILVER_ORDER_ITEMS: silver.ITEM.accepted(validation.order_items),
            assertions.SILVER_PAYMENTS: silver.PAYMENT.accepted(validation.payments),
            assertions.QUARANTINE: validation.quarantine(),
        }
        write_silver = partial(
            transform.store_silver, warehouse, validation, self.dates
        )
        run_concurrently(
            warehouse.spark, [write_silver, partial(self._enforce, tables)]
        )
        # Check other dates for duplicate orders after writing, so at least one of two concurrent runs sees the other.
        # Items and payments are partitioned by order date, so they are duplicated across dates only if their order is.
        if (
            self.checked
            and not (
                duplicate_orders := warehouse.order_index.namesakes(orders, self.dates)
            ).isEmpty()
        ):
            assertions.enforce_assertions(
                {assertions.SILVER_ORDERS: orders.unionByName(duplicate_orders)}
            )
        warehouse.record_build("silver", self.loads)

    def _facts(self, validation: silver.ValidationResults | None) -> DataFrame:
        """Build facts, skipping dates where a stream has written newer facts until Silver catches up."""
        warehouse = self.warehouse
        skipped_dates = Dates.found_in(
            warehouse.newer_than_built(self._built("facts"), "silver"), "_business_date"
        )
        if skipped_dates:
            logger.warning(
                "Facts are newer than Silver for %s and stay as they are; run apply-reloads",
                skipped_dates,
            )
        dates = Dates(set(self.dates) - set(skipped_dates))
        if validation is None:
            facts = gold.build_facts_from_silver(
                warehouse.order_items.read(dates), warehouse.orders.read(dates)
            )
        else:
            items = silver.ITEM.accepted(validation.order_items, "order_status")
            facts = gold.to_fact_rows(items).filter(
                ~skipped_dates.include("business_date")
            )
        write_facts = partial(transform.store_facts, warehouse, facts, dates)
        run_concurrently(
            warehouse.spark,
            [write_facts, partial(self._enforce, {assertions.FACTS: facts})],
        )
        warehouse.record_build("facts", self._built("silver"))
        return facts

    def _dimensions(self, facts: DataFrame) -> None:
        warehouse = self.warehouse
        run_concurrently(
            warehouse.spark,
            [
                partial(transform.store_dim_product, warehouse, self.snapshot.catalog),
                partial(transform.store_dim_date, warehouse),
            ],
        )
        products = warehouse.dim_product.read()
        tables = {
            assertions.DIM_PRODUCT: products,
            assertions.REPORT: gold.report(facts, products),
        }
        run_concurrently(
            warehouse.spark, [warehouse.publish_report, partial(self._enforce, tables)]
        )
        warehouse.record_build("dimensions", self._built("facts"))

    def _built(self, step: str) -> DataFrame:
        return self.warehouse.built_loads(step).filter(
            self.dates.include("_business_date")
        )

    def _enforce(self, tables: Mapping[assertions.TableAssertions, DataFrame]) -> None:
        if self.checked:
            assertions.enforce_assertions(tables)


@contextmanager
def logged(step: str, dates: Dates) -> Iterator[None]:
    logger.info("Step %s started for %s", step, dates)
    start_time = time.monotonic()
    yield
    logger.info("Step %s finished in %.1f s", step, time.monotonic() - start_time)
