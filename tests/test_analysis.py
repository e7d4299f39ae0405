"""Price index, undone corrections and promotions on made-up products."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from strata.plans.analysis import chained_index, promotion_rating_effect, sales_as_sold, undone_corrections
from tests.history_rows import history

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def index_of(spark, prices):
    rows = [(p, (START + timedelta(d)).date(), price, category) for p, d, price, category in prices]
    found = chained_index(spark.createDataFrame(rows, "product_id int, day date, price double, category string"))
    return {(r.category, r.day.day - 1): (round(r.price_index, 6), r.matched_products) for r in found.collect()}


def test_only_price_moves_of_the_same_products_count(spark):
    prices = [(1, 0, 10.0, "a"), (1, 1, 20.0, "a"), (2, 0, 5.0, "a"), (2, 1, 5.0, "a"),    # factors 2 and 1
              (3, 1, 900.0, "a"), (4, 0, 1.0, "a"), (4, 1, 3.0, None),                     # one enters, one moves away
              (1, 2, 20.0, "a"), (2, 2, None, "a"), (3, 2, 0.0, "a"), (1, 4, 10.0, "a")]   # no price, and a day left out
    assert index_of(spark, prices) == {("a", 0): (100.0, 0), ("a", 1): (141.421356, 2), (None, 1): (100.0, 0),
                                       ("a", 2): (141.421356, 1), ("a", 4): (141.421356, 0)}
    scaled = index_of(spark, [(p, d, price and price * 7, c) for p, d, price, c in prices])
    assert scaled == index_of(spark, prices)


def test_undone_corrections_equal_a_search(spark):
    random.seed(3)
    hours = [timedelta(hours=random.randrange(240)) for _ in range(60)] + [timedelta(hours=2), timedelta(hours=26)]
    fixes = [(i, random.randrange(5), random.choice([1.0, 2.0, None]), START + h) for i, h in enumerate(hours)]
    raw = [(p, f"2026-03-{d + 1:02}", f"2026-03-{d + 1 + late:02}T01:00:00+00:00", random.choice([1.0, 2.0, None]))
           for p in range(4) for d in range(10) for late in random.sample([0, 1, 2], random.randrange(3))]
    expected = []
    for fix_id, product, price, at in fixes:
        loads = {}
        for p, dt, landed, new in raw:
            if p == product:
                loads[dt] = max(loads.get(dt, ("", 0)), (landed, new or 0))
        after = [(START + timedelta(days=int(dt[-2:]) - 1, hours=2), dt, new or None) for dt, (_, new) in loads.items()]
        after = sorted(load for load in after if load[0] > at)
        if price is None or not after or after[0][2] == price:
            continue
        if not any(p == product and q is not None and (t, i) > (at, fix_id) and t < after[0][0] for i, p, q, t in fixes):
            expected.append((fix_id, after[0][1], after[0][2]))
    found = undone_corrections(spark.createDataFrame(fixes, "fix_id bigint, product_id bigint, price double, requested_at timestamp"),
                               spark.createDataFrame(raw, "id bigint, dt string, ingested_at string, price double"))
    assert sorted((r.fix_id, r.overwritten_dt, r.feed_price) for r in found.collect()) == expected
    assert len(expected) > 5


def test_a_promotion_is_cheaper_than_before_and_after(spark, tmp_path):
    history(spark, [(1, 1, 3, "a", 9.0, 10), (1, 3, 4, "a", 5.0, 14), (1, 4, 5, "b", 5.0, 20), (1, 5, None, "a", 8.0, 30),
                    (2, 1, 2, "a", 1.0, 1), (2, 2, 3, "a", 2.0, 1), (2, 3, None, "a", 1.0, None),
                    (3, 1, 2, "a", None, 1), (3, 2, 3, "a", 1.0, 1), (3, 3, None, "a", 2.0, 1)]).write.parquet(
        f"{tmp_path}/product_history.parquet")
    row, = promotion_rating_effect(spark, str(tmp_path)).collect()
    assert (row.product_id, row.started_at.day, row.ended_at.day, row.usual_price, row.promo_price) == (1, 3, 5, 9.0, 5.0)
    assert (row.ratings_per_day, row.ratings_per_day_before) == pytest.approx((8.0, 2.0))


def test_sales_count_for_the_category_of_their_day(spark):
    versions = history(spark, [(1, 1, 3, "a", 2.0, 1), (1, 3, None, "b", 5.0, 1), (2, 2, None, None, None, 1),
                               (3, 1, None, "a", 1.0, 1), (3, 4, 6, "c", 3.0, 1)])  # the first version of 3 lost its end
    sales = [(1, 1, 10.0), (1, 1, 10.0), (1, 2, 1.0), (1, 3, 1.0), (2, 1, 7.0), (2, 2, 7.0), (3, 5, 2.0), (3, 6, 4.0), (9, 1, 1.0)]
    rows = spark.createDataFrame([(p, START.replace(month=1, day=d), q) for p, d, q in sales], "product_id bigint, sold_at timestamp, quantity double")
    found = {tuple(r) for r in sales_as_sold(rows, versions.unionByName(versions)).collect()}
    assert found == {("a", 4, 25.0, 46.0, 4), ("b", 1, 1.0, 5.0, 0), (None, 1, 7.0, None, 0), ("c", 1, 2.0, 6.0, 0)}
