"""Test reports and dimensions on small synthetic inputs against hand-calculated results."""

from datetime import date

import pytest

from ordermill.dates import Dates
from ordermill.plans import gold
from ordermill.reports import customers, delivery, reviews, sellers
from tests.builders import at, delivered, item, order, review, shop
from tests.compare import rows


def make_customer(order_id, unique_id, state=None, city=None):
    address = {"customer_state": state, "customer_city": city}
    return {"customer_id": f"c-{order_id}", "customer_unique_id": unique_id, **address}


def test_seller_history_includes_only_deliveries_strictly_before_purchase(spark):
    orders = [
        delivered("late", "2018-03-01", "2018-03-05 10:00", "2018-03-04"),
        delivered("same day", "2018-03-02", "2018-03-06 23:00", "2018-03-06"),
        delivered("no estimate", "2018-03-02", "2018-03-03"),
        order("at delivery", "2018-03-05 10:00", "canceled"),
        order("after", "2018-03-07", "shipped"),
        delivered("before itself", "2018-03-09", "2018-03-08", "2018-03-01"),
    ]
    items = [
        *(item(row["order_id"]) for row in orders),
        item("late", 2),
        item("after", 2, seller="s2"),
        item("gone"),
    ]
    assert rows(
        sellers.compute_history_at_purchase(
            shop(spark, orders=orders, order_items=items)
        )
    ) == [
        ("after", "s1", 2, 1, 0.5, at("2018-03-06 23:00")),
        ("after", "s2", 0, 0, None, None),
        ("at delivery", "s1", 0, 0, None, None),
        ("before itself", "s1", 2, 1, 0.5, at("2018-03-06 23:00")),
        *[
            (order_id, "s1", 0, 0, None, None)
            for order_id in ("late", "no estimate", "same day")
        ],
    ]


def test_backlog_includes_order_through_day_before_delivery(spark):
    orders = [
        delivered("slow", "2018-03-01 23:00", "2018-03-04 00:30", "2018-03-02 08:00"),
        delivered("same day", "2018-03-02 08:00", "2018-03-02 20:00"),
        delivered("time unknown", "2018-03-01", None),
        order("old", "2018-02-01", "shipped"),
        order(
            "born overdue",
            "2018-03-04",
            "shipped",
            order_estimated_delivery_date=at("2018-03-01"),
        ),
        order("lost", "2018-03-01", "canceled"),
    ]
    backlog = delivery.compute_backlog(
        shop(spark, orders=orders), Dates.between(date(2018, 2, 28), date(2018, 3, 4))
    )
    assert [counts for _, *counts in rows(backlog)] == [
        [1, 0],
        [2, 0],
        [2, 0],
        [2, 1],
        [2, 1],
    ]


def test_delivery_percentiles_interpolate_between_durations(spark):
    arrivals = {
        "a": "03-02",
        "b": "03-03",
        "c": "03-03",
        "d": "03-13",
        "stateless": "03-01 12:00",
        "early": "02-01",
    }
    orders = [
        delivered(order_id, "2018-03-01", f"2018-{arrival}")
        for order_id, arrival in arrivals.items()
    ]
    customer_rows = [
        make_customer(order_id, order_id, "SP")
        for order_id in ("a", "b", "c", "d", "early")
    ]
    assert rows(
        delivery.compute_duration_percentiles(
            shop(spark, orders=orders, customers=customer_rows)
        )
    ) == [
        (None, 1, 0.5, 0.5, 0.5),
        ("SP", 4, 2.0, pytest.approx(9.0), pytest.approx(11.7)),
    ]


def test_rfm_scores_use_count_of_strictly_lower_ranked_customers(spark):
    purchases = {
        "a1": ("ana", 1, "30.00"),
        "a2": ("ana", 8, "20.00"),
        "b": ("bo", 8, "50.00"),
        "c": ("cy", 2, "-5.00"),
    }
    source = shop(
        spark,
        orders=[
            order(order_id, f"2018-03-0{day}")
            for order_id, (_, day, _) in purchases.items()
        ]
        + [order("lost", "2018-03-10", "canceled"), order("empty", "2018-03-09")],
        order_items=[
            item(order_id, price=price) for order_id, (*_, price) in purchases.items()
        ]
        + [item("lost")],
        customers=[
            make_customer(order_id, unique_id)
            for order_id, (unique_id, *_) in purchases.items()
        ]
        + [make_customer("lost", "cy"), make_customer("empty", "di")],
    )
    assert rows(
        customers.compute_rfm_scores(customers.compute_rfm_metrics(source))
    ) == [
        ("ana", 2, 2, 50, 2, 4, 2),
        ("bo", 2, 1, 50, 2, 1, 2),
        ("cy", 8, 1, -5, 1, 1, 1),
    ]


def test_selects_latest_valid_review_and_breaks_ties_by_smallest_id(spark):
    review_rows = [
        review("old", "a", 1, "2018-03-10"),
        *[
            review("y", "a", 2, "2018-03-12"),
            review("x", "a", 3, "2018-03-12", "  fine\t "),
        ]
        * 2,
        review("unanswered", "a", 4, None),
        review("off scale", "a", 6, "2018-03-20"),
        review("x", "b", 5, None, "  "),
        review("scoreless", "c", None),
    ]
    assert rows(
        reviews.get_latest_reviews(shop(spark, order_reviews=review_rows).order_reviews)
    ) == [
        ("a", "x", 3, "fine\t", at("2018-03-12"), 4),
        ("b", "x", 5, None, None, 1),
    ]


def test_dim_customer_takes_all_address_fields_from_latest_purchase(spark):
    first, last = "2018-03-01", "2018-03-05"
    source = shop(
        spark,
        orders=[
            order("1", first),
            order("2", last, "canceled"),
            order("3", last),
            order("unknown"),
        ],
        customers=[
            *[
                make_customer("0", "ana", "BA"),
                make_customer("1", "ana", "SP", "santos"),
            ],
            *[make_customer("2", "ana", "RJ"), make_customer("3", "ana", "MG")],
            *[make_customer("5", "bo", "PR"), make_customer("4", "bo", "SC")],
        ],
    )
    assert rows(gold.dim_customer(source.customers, source.orders)) == [
        ("ana", None, None, "RJ", 3, at(first), at(last)),
        ("bo", None, None, "SC", 0, None, None),
    ]
