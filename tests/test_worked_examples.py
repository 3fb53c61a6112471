"""Tests comparing each report with manually calculated results on a small dataset.

Restaurant r1 sells p1 for 100, and from April 5 for 120; p2 is removed from its menu on that day.
Product ps is on the menus of both r1 and r2. April 1, 2024 is a Monday.

    order  user  finished         sales                      bonus paid, granted  deliveries
    o1     u1    April 1 CLOSED   2 x p1 at 100              190, 10              d1, d2
    o2     u1    April 8 CLOSED   30 x p1 at 110, ps at 40   5, 300               d3
    o3     u2    April 8 CANCELLED, later CLOSED; p2 at 50   0, 0
    o4     u2    May 6 CLOSED     none                                            d4, d5
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from dishledger.queries.catalog import QUERIES
from dishledger.sources.staging import COURIER_PAGES, DELIVERY_PAGES
from tests import builders as make
from tests.builders import parse_ts, make_sale_line, trip
from tests.comparing import rows

T1 = "2024-04-01 12:00:00"
T2 = "2024-04-08 12:00:00"
T3 = "2024-04-08 13:00:00"
T4 = "2024-05-06 12:00:00"
REPRICED = "2024-04-05 00:00:00"
LATE = "2024-06-01 00:00:00"
START = parse_ts(make.EARLY_TS)
NO_END = datetime(2099, 12, 31)
APRIL_1 = date(2024, 4, 1)
APRIL_8 = date(2024, 4, 8)
MAY_6 = date(2024, 5, 6)


def with_row_id(row_id, row):
    return make.with_overrides(row, row_id=row_id)


INPUT_ROWS = [
    make.user("u1"),
    make.user("u2", time=T1, loaded=LATE),
    make.restaurant("r1", {"p1": 100, "p2": 50, "ps": 40}),
    make.restaurant("r1", {"p1": 120, "ps": 40}, time=REPRICED),
    with_row_id(-1, make.restaurant("r2", {"ps": 30}, envelope="2024-01-01 00:00:02")),
    with_row_id(1, make.order("o1", T1, cost=200)),
    with_row_id(2, make.order("o2", T2, cost=3340)),
    with_row_id(3, make.order("o3", T2, "CANCELLED", "u2")),
    with_row_id(4, make.order("o3", T3, "CLOSED", "u2")),
    with_row_id(5, make.order("o4", T4, by="u2")),
    with_row_id(6, make.order("o5", T4, by="u9")),
    with_row_id(7, make.order("o6", LATE, envelope=None)),
    make.make_event(
        "o1",
        T1,
        make_sale_line("p1", 100, 2, 190, 10),
        make_sale_line("p1", 9),
        make_sale_line("p9", 7, 2),
        event_id=1,
    ),
    make.make_event(
        "o2",
        T2,
        make_sale_line("p1", 110, 30, 5, 300),
        make_sale_line("ps", 40),
        event_id=2,
    ),
    make.make_event("o3", T2, make_sale_line("p2", 50), event_id=3),
    make.make_event("o5", T4, make_sale_line("p1", 120), event_id=4),
    make.courier("c1", "Kim"),
    make.courier("c2", "Lee"),
    make.make_delivery(
        "d1", T1, "o1", rate=5, tip=10, delivery_ts="2024-04-01 12:10:00.9"
    ),
    make.make_delivery("d1", T1, "o1", rate=4, tip=30, loaded=LATE),
    make.make_delivery("d2", T1, "o1", rate=3, delivery_ts="2024-04-01 12:30:00"),
    make.make_delivery("d3", T2, "o2", rate=4),
    make.make_delivery("d4", T4, "o4", rate=5),
    make.make_delivery("d5", T4, "o4", "c9", rate=2),
    *make.pull(
        COURIER_PAGES, 1, [{"_id": "c1", "name": "Kim B"}, {"_id": "c3", "name": None}]
    ),
    *make.pull(DELIVERY_PAGES, 1, [trip("d4", T4, "o4"), trip("d6", T4, rate=4.5)]),
    make.make_response(DELIVERY_PAGES, 1, 1, None, status=503),
    make.make_response(DELIVERY_PAGES, 2, 0, [trip("d7", T4, tip="1.50")]),
    make.make_setting("dm_users", "2024-04-04 11:00:00"),
    make.make_setting("fct_deliveries", T1),
]

EXPECTED = {
    # April's average rating is 4, so pay is 7% of revenue (200, 200 and 3380), with a minimum of 150.
    "courier_pay_per_delivery": [
        ("c1", 2024, 4, 3, Decimal("264.6"), Decimal("536.6"), 2, 272),
        ("c1", 2024, 5, 1, 200, 200, 1, 0),
    ],
    "courier_roster_diff": [
        ("c1", "Kim", "Kim B", "renamed"),
        ("c2", "Lee", None, "gone"),
        ("c3", None, None, "new"),
    ],
    "courier_tier_moves": [
        ("c1", 2024, 4, 2, None, "new", 1),
        ("c1", 2024, 5, 4, 2, "up", 1),
    ],
    "cursor_late_rows": [
        ("dm_users", 2, 1, 0, parse_ts(LATE)),
        ("fct_deliveries", 0, 1, 1, parse_ts(LATE)),
    ],
    "customer_cohorts": [
        (APRIL_1, 0, 1, 1, 1, 1, 200),
        (APRIL_1, 1, 1, 1, 1, 1, 3380),
        (MAY_6, 0, 1, 1, 1, 1, 0),
    ],
    "delivery_revisions": [("d1", "c1", 5, 4, 10, 30, 19)],
    "envelope_mismatches": [
        ("ordersystem_orders", 7, False, True, None, parse_ts(LATE), None),
        (
            "ordersystem_restaurants",
            -1,
            False,
            True,
            parse_ts("2024-01-01 00:00:02"),
            START,
            2_000_000,
        ),
    ],
    "feed_pull_audit": [
        ("couriers", 1, 2, 0, 2, 2, True, None),
        ("deliveries", 1, 3, 1, 2, 2, True, None),
        ("deliveries", 2, 1, 0, 1, 1, False, 1),
    ],
    "feed_records": [
        (1, 0, 0, True, "d4", "o4", "c1", parse_ts(T4), 5, 0),
        (1, 0, 1, False, None, None, None, None, None, None),
        (2, 0, 0, True, "d7", "o1", "c1", parse_ts(T4), 5, Decimal("1.5")),
    ],
    "order_revenue_audit": [
        ("o1", "several_deliveries", "r1", 200, 200),
        ("o2", "cost_differs", "r1", 3340, 3380),
        ("o2", "other_restaurant", "r1", 3340, 3380),
        ("o4", "no_courier", "r1", None, None),
        ("o4", "no_sales", "r1", None, None),
        ("o4", "several_deliveries", "r1", None, None),
    ],
    "order_status_flips": [
        ("o3", "CANCELLED", parse_ts(T2), "CLOSED", parse_ts(T3), 50)
    ],
    "product_price_history": [
        ("r1", "p1", START, parse_ts(REPRICED), 100, False),
        ("r1", "p1", parse_ts(REPRICED), NO_END, 120, True),
        ("r1", "p2", START, parse_ts(REPRICED), 50, False),
        ("r1", "ps", START, NO_END, 40, True),
        ("r2", "ps", START, NO_END, 30, True),
    ],
    "sale_price_audit": [
        ("o1", "r1", "p1", 100, 100, "match", 0),
        ("o2", "r1", "p1", 110, 120, "below", -300),
        ("o2", "r1", "ps", 40, 40, "match", 0),
        ("o2", "r2", "ps", 40, 30, "above", 10),
        ("o3", "r1", "p2", 50, None, "off_menu", None),
    ],
    "rejected_orders": [
        (4, "o3", "u2", "r1", parse_ts(T3), "superseded"),
        (6, "o5", "u9", "r1", parse_ts(T4), "unknown_user"),
        (7, "o6", "u1", "r1", parse_ts(LATE), "no_time"),
    ],
    "rejected_sale_lines": [
        (1, parse_ts(T1), 1, "o1", "p1", 9, "repeated"),
        (1, parse_ts(T1), 2, "o1", "p9", 14, "unknown_product"),
        (4, parse_ts(T4), 0, "o5", "p1", 120, "unknown_order"),
    ],
    # 0.75 * 200 - 190 = -40 is carried forward and offset against 0.75 * 3340 - 5 = 2500.
    "restaurant_payout_carryover": [
        ("r1", APRIL_1, -40, 0, 0, 40),
        ("r1", APRIL_8, 2500, 40, 2460, 0),
        ("r2", APRIL_8, 30, 0, 30, 0),
    ],
    "restaurant_revenue_trend": [
        ("r1", APRIL_1, 200, 200, 200, None),
        *[("r1", date(2024, 4, day), 0, 200, 200, None) for day in range(2, 8)],
        ("r1", APRIL_8, 3340, 3340, 3540, 16.7),
        ("r2", APRIL_8, 40, 40, 40, None),
    ],
    "restaurant_service_levels": [
        ("r1", APRIL_1, 1, 0, 2, 600, 1800, 4),
        ("r1", APRIL_8, 2, 0.5, 0, None, None, 4),
        ("r1", MAY_6, 1, 0, 0, None, None, 3.5),
    ],
    "settlement_rollup": [
        ("month", "ALL", "2024-04", 3, 3, 3580, 895, 2490),
        ("restaurant", "r1", "ALL", 2, 2, 3540, 885, 2460),
        ("restaurant", "r2", "ALL", 1, 1, 40, 10, 30),
        ("restaurant_month", "r1", "2024-04", 2, 2, 3540, 885, 2460),
        ("restaurant_month", "r2", "2024-04", 1, 1, 40, 10, 30),
        ("total", "ALL", "ALL", 3, 3, 3580, 895, 2490),
    ],
    "shared_product_ids": [("ps", 2, ["r1", "r2"], 1, 80, 40)],
    "staging_bulk_append": [
        ("2024-04-01", 3, 0, 3, 2),
        ("2024-04-08", 1, 0, 1, 1),
        ("2024-05-06", 2, 2, 4, 2),
    ],
    "top_products": [
        ("r1", APRIL_1, "p1", "dish p1", 32, 3500, 1, 3500 / 3540),
        ("r1", APRIL_1, "ps", "dish ps", 1, 40, 2, 40 / 3540),
        ("r2", APRIL_1, "ps", "dish ps", 1, 40, 1, 1),
    ],
    "user_bonus_balance": [
        ("u1", "o1", parse_ts(T1), 10, 190, -180, True),
        ("u1", "o2", parse_ts(T2), 300, 5, 115, True),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = make.write_inputs(tmp_path_factory.mktemp("business"), INPUT_ROWS)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query_name=name: rows(QUERIES[query_name](spark, input_dir))
        )
        for name in EXPECTED
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name]
