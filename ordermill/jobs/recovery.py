"""Resume interrupted runs and apply reloads. Pending work is derived solely from persisted state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.jobs.build import TRANSFORMS, Build
from ordermill.jobs.daily import run_transforms
from ordermill.jobs.extract import extract_shop
from ordermill.operators.combine import stack, sum_by_key
from ordermill.plans.bronze import LOAD_KEY, SHOP_LOAD, get_latest_shop_loads
from ordermill.schemas import EXTRACTED_TABLES
from ordermill.session import checkpoint
from ordermill.sources.shop import Shop
from ordermill.storage.warehouse import Warehouse

UNFINISHED_BUILD = "unfinished build"


def find_unfinished_dates(warehouse: Warehouse, dates: Dates) -> DataFrame:
    """Return the dates whose last run did not complete, with the ``reason``.

    'never committed' and 'unfinished reload' mean the run was interrupted before its commit. 'unfinished build'
    means it was interrupted afterwards, which is only detectable for loads committed by this warehouse.
    """
    bronze = warehouse.bronze(dates)
    loads_by_stage = {
        "committed": bronze.current_loads(),
        "landed": stack(
            bronze.table(table).select(LOAD_KEY) for table in EXTRACTED_TABLES
        ),
        "committed_here": warehouse.loads.read().filter(
            F.col("load_kind") == SHOP_LOAD
        ),
        "built": warehouse.built_loads(*TRANSFORMS),
    }
    stage_dfs = [
        df.select("_business_date", F.col("_loaded_at").alias(stage))
        for stage, df in loads_by_stage.items()
    ]
    latest_df = (
        stack([dates.to_frame(warehouse.spark, "_business_date"), *stage_dfs])
        .filter(dates.include("_business_date"))
        .groupBy(F.col("_business_date").alias("business_date"))
        .agg(*[F.max(stage).alias(stage) for stage in loads_by_stage])
    )
    last_committed, last_landed, last_local_commit, last_built = map(
        F.col, loads_by_stage
    )
    reason = (
        F.when(last_committed.isNull(), "never committed")
        .when(last_landed > last_committed, "unfinished reload")
        .when(
            last_local_commit.isNotNull()
            & (last_built.isNull() | (last_built < last_local_commit)),
            UNFINISHED_BUILD,
        )
    )
    return latest_df.select("business_date", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def resume(warehouse: Warehouse, shop: Shop, dates: Dates) -> DataFrame:
    """Resume and return the interrupted runs in ``dates``. Runs that already committed are rebuilt, not re-extracted."""
    unfinished_df = checkpoint(find_unfinished_dates(warehouse, dates))
    if extract_dates := Dates.found_in(
        unfinished_df.filter(F.col("reason") != UNFINISHED_BUILD), "business_date"
    ):
        extract_shop(warehouse, shop, extract_dates)
    if build_dates := Dates.found_in(unfinished_df, "business_date"):
        run_transforms(warehouse, build_dates)
    return unfinished_df


def apply_reloads(warehouse: Warehouse, checked: bool = True) -> DataFrame:
    """Rebuild the dates where any step is behind the latest commit and return before/after totals."""
    reloads_df = checkpoint(
        warehouse.newer_than_built(
            get_latest_shop_loads(warehouse.commit_records()), *TRANSFORMS
        )
    )
    build = Build.of_loads(warehouse, reloads_df, checked=checked)
    dates = build.dates
    before_df = checkpoint(_compute_date_totals(warehouse, dates, "before"))
    if dates:
        build.run()
    metric_cols = [
        f"{metric}_{phase}"
        for metric in ("items", "quarantined", "revenue")
        for phase in ("before", "after")
    ]
    return before_df.join(
        _compute_date_totals(warehouse, dates, "after"), "business_date"
    ).select("business_date", *metric_cols)


def _compute_date_totals(warehouse: Warehouse, dates: Dates, phase: str) -> DataFrame:
    revenue = F.when(F.col("counts_as_revenue"), F.col("price")).alias(
        f"revenue_{phase}"
    )
    return sum_by_key(
        ["business_date"],
        dates.to_frame(warehouse.spark),
        warehouse.facts.read(dates).select(
            "business_date", F.lit(1).alias(f"items_{phase}"), revenue
        ),
        warehouse.quarantine.read(dates).select(
            "business_date", F.lit(1).alias(f"quarantined_{phase}")
        ),
    )
