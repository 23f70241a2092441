"""Silver layer: every row of a Bronze snapshot is either accepted or quarantined with one failure reason.

Rules are listed in order of precedence. Duplicates are ranked before any lookup, so a top-ranked row that
references an unknown product is rejected even if a lower-ranked duplicate references a known one.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.commerce import ORDER_STATUSES
from ordermill.functions.parsing import parse_integer, parse_money, parse_timestamp
from ordermill.operators.combine import join_lookup, stack
from ordermill.operators.validation import EntitySpec, ParsedColumn, ValidationRule
from ordermill.plans.bronze import Snapshot
from ordermill.plans.catalog import dim_product
from ordermill.session import run_concurrently

_PARENT_KEY = ("order_id", "_business_date")
_PARENT_RULES = (
    ValidationRule("unknown order", "parent_accepted IS NULL", needs_other_rows=True),
    ValidationRule(
        "parent order quarantined", "NOT parent_accepted", needs_other_rows=True
    ),
)

ORDER = EntitySpec(
    name="order",
    parsed={
        "purchased_at": ParsedColumn("order_purchase_timestamp", parse_timestamp),
        "estimated_delivery_at": ParsedColumn(
            "order_estimated_delivery_date", parse_timestamp
        ),
        "delivered_at": ParsedColumn("order_delivered_customer_date", parse_timestamp),
    },
    key=("order_id",),
    tie_breakers=(
        "order_status",
        "order_purchase_timestamp",
        "customer_id",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    rules=(
        ValidationRule("missing order_id", "order_id IS NULL"),
        ValidationRule("duplicate order_id", "occurrence > 1", needs_other_rows=True),
        ValidationRule("missing customer_id", "customer_id IS NULL"),
        ValidationRule("invalid order_purchase_timestamp", "purchased_at IS NULL"),
        ValidationRule("missing order_status", "order_status IS NULL"),
        ValidationRule("unknown order_status", f"order_status NOT IN {ORDER_STATUSES}"),
    ),
    output={
        "business_date": "_business_date",
        "order_id": "order_id",
        "customer_id": "customer_id",
        "order_status": "order_status",
        "purchased_at": "purchased_at",
        "estimated_delivery_at": "estimated_delivery_at",
        "delivered_at": "delivered_at",
    },
)

ITEM = EntitySpec(
    name="order_item",
    parsed={
        "parsed_number": ParsedColumn("order_item_id", parse_integer),
        "parsed_price": ParsedColumn("price", parse_money),
        "parsed_freight": ParsedColumn("freight_value", parse_money),
    },
    key=("order_id", "parsed_number"),
    tie_breakers=(
        "product_id",
        "price",
        "freight_value",
        "seller_id",
        "shipping_limit_date",
        "order_item_id",
    ),
    rules=(
        ValidationRule("missing order_id", "order_id IS NULL"),
        ValidationRule("invalid order_item_id", "parsed_number IS NULL"),
        ValidationRule("duplicate order item", "occurrence > 1", needs_other_rows=True),
        *_PARENT_RULES,
        ValidationRule("missing product_id", "product_id IS NULL"),
        ValidationRule(
            "unknown product", "product_listed IS NULL", needs_other_rows=True
        ),
        ValidationRule("invalid price", "parsed_price IS NULL"),
        ValidationRule("negative price", "parsed_price < 0"),
        ValidationRule("invalid freight_value", "parsed_freight IS NULL"),
        ValidationRule("negative freight_value", "parsed_freight < 0"),
    ),
    output={
        "business_date": "_business_date",
        "order_id": "order_id",
        "order_item_id": "parsed_number",
        "product_id": "product_id",
        "seller_id": "seller_id",
        "price": "parsed_price",
        "freight": "parsed_freight",
    },
)

PAYMENT = EntitySpec(
    name="payment",
    parsed={
        "parsed_number": ParsedColumn("payment_sequential", parse_integer),
        "parsed_installments": ParsedColumn("payment_installments", parse_integer),
        "parsed_value": ParsedColumn("payment_value", parse_money),
    },
    key=("order_id", "parsed_number"),
    tie_breakers=(
        "payment_type",
        "payment_value",
        "payment_installments",
        "payment_sequential",
    ),
    rules=(
        ValidationRule("missing order_id", "order_id IS NULL"),
        ValidationRule("invalid payment_sequential", "parsed_number IS NULL"),
        ValidationRule("duplicate payment", "occurrence > 1", needs_other_rows=True),
        *_PARENT_RULES,
        ValidationRule("invalid payment_value", "parsed_value IS NULL"),
        ValidationRule("negative payment_value", "parsed_value < 0"),
    ),
    output={
        "business_date": "_business_date",
        "order_id": "order_id",
        "payment_sequential": "parsed_number",
        "payment_type": "payment_type",
        "payment_installments": "parsed_installments",
        "payment_value": "parsed_value",
    },
)


@dataclass(frozen=True)
class ValidationResults:
    """Every row of a snapshot with its ``occurrence`` and ``failure_reason``."""

    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame

    def quarantine(self) -> DataFrame:
        """Return all rejected rows. Exact duplicates are retained so that row counts reconcile."""
        return stack(
            [
                ORDER.rejected(self.orders),
                ITEM.rejected(self.order_items),
                PAYMENT.rejected(self.payments),
            ]
        )


def validate_all(
    snapshot: Snapshot, keep: Callable[[DataFrame], DataFrame] | None = None
) -> ValidationResults:
    """Validate all three entities, sharing one parent order lookup between items and payments.

    Pass ``keep`` to cache or checkpoint each entity's results if they will be read more than once.
    The lookup is then built from the persisted orders, and each Bronze table is fully scanned only once.
    """
    spark = snapshot.orders.sparkSession

    def prune_and_persist(entity: EntitySpec, validated: DataFrame) -> DataFrame:
        pruned = entity.without_spare_text(validated)
        return keep(pruned) if keep else pruned

    validated_orders, ranked_items, ranked_payments = run_concurrently(
        spark,
        [
            lambda: prune_and_persist(ORDER, validate_orders(snapshot)),
            partial(ITEM.all_copies, snapshot.order_items),
            partial(PAYMENT.all_copies, snapshot.order_payments),
        ],
    )
    parent_lookup = (
        _build_parent_lookup_from_results(validated_orders)
        if keep
        else _build_parent_lookup(snapshot)
    )
    child_tasks = [
        partial(
            prune_and_persist,
            ITEM,
            _apply_item_rules(ranked_items, parent_lookup, snapshot.catalog),
        ),
        partial(
            prune_and_persist,
            PAYMENT,
            _apply_payment_rules(ranked_payments, parent_lookup),
        ),
    ]
    return ValidationResults(validated_orders, *run_concurrently(spark, child_tasks))


def validate_orders(snapshot: Snapshot) -> DataFrame:
    """Return every order row with its ``occurrence`` and ``failure_reason``."""
    return ORDER.judge(ORDER.all_copies(snapshot.orders))


def validate_order_items(snapshot: Snapshot) -> DataFrame:
    """Return every item row with its ``occurrence`` and ``failure_reason``."""
    return _apply_item_rules(
        ITEM.all_copies(snapshot.order_items),
        _build_parent_lookup(snapshot),
        snapshot.catalog,
    )


def validate_deduplicated_items(snapshot: Snapshot) -> DataFrame:
    """Validate only the top-ranked row for each item, since the other duplicates are never accepted."""
    return _apply_item_rules(
        ITEM.first_copies(snapshot.order_items),
        _build_parent_lookup(snapshot),
        snapshot.catalog,
    )


def validate_payments(snapshot: Snapshot) -> DataFrame:
    """Return every payment row with its ``occurrence`` and ``failure_reason``."""
    return _apply_payment_rules(
        PAYMENT.all_copies(snapshot.order_payments), _build_parent_lookup(snapshot)
    )


def orders(snapshot: Snapshot) -> DataFrame:
    """Return the accepted orders. The load's business date is used even if the purchase date differs."""
    return ORDER.accepted(ORDER.judge(ORDER.first_copies(snapshot.orders)))


def order_items(snapshot: Snapshot, *extra_columns: str) -> DataFrame:
    """Return the accepted items. ``extra_columns`` may include the lookup columns ``order_status`` and ``product_category``."""
    return ITEM.accepted(validate_deduplicated_items(snapshot), *extra_columns)


def payments(snapshot: Snapshot) -> DataFrame:
    """Return the accepted payments."""
    return PAYMENT.accepted(
        _apply_payment_rules(
            PAYMENT.first_copies(snapshot.order_payments),
            _build_parent_lookup(snapshot),
        )
    )


def _apply_item_rules(
    ranked_items: DataFrame, parent_lookup: DataFrame, catalog: DataFrame
) -> DataFrame:
    product_lookup = dim_product(catalog).select(
        "product_id", "product_category", F.lit(True).alias("product_listed")
    )
    return ITEM.judge(
        join_lookup(
            join_lookup(ranked_items, parent_lookup, _PARENT_KEY),
            product_lookup,
            ["product_id"],
        )
    )


def _apply_payment_rules(
    ranked_payments: DataFrame, parent_lookup: DataFrame
) -> DataFrame:
    return PAYMENT.judge(join_lookup(ranked_payments, parent_lookup, _PARENT_KEY))


def _build_parent_lookup(snapshot: Snapshot) -> DataFrame:
    """Build a lookup of whether each order is accepted and, if so, its status.

    Duplicates do not need ranking here: an order is accepted if any of its rows is valid, and it takes the
    alphabetically first status among those. Aggregating the status index lets Spark use hash aggregation.
    """
    statuses = F.lit(sorted(ORDER_STATUSES))
    status_index = F.when(
        ORDER.own_failure().isNull(),
        F.array_position(statuses, F.col("order_status")).cast("int"),
    )
    min_status_per_order = (
        ORDER.typed(snapshot.orders)
        .groupBy(*_PARENT_KEY)
        .agg(F.min(status_index).alias("place"))
    )
    return min_status_per_order.select(
        *_PARENT_KEY,
        F.element_at(statuses, F.col("place")).alias("order_status"),
        F.col("place").isNotNull().alias("parent_accepted"),
    )


def _build_parent_lookup_from_results(validated_orders: DataFrame) -> DataFrame:
    """Build the parent order lookup from orders that have already been validated."""
    is_accepted = F.col("failure_reason").isNull()
    return validated_orders.filter(F.col("occurrence") == 1).select(
        *_PARENT_KEY,
        F.when(is_accepted, F.col("order_status")).alias("order_status"),
        is_accepted.alias("parent_accepted"),
    )
