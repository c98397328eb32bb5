"""Revenue over time, returning buyers, purchase sequences and people with several ids."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.plans import buying, people, revenue
from starhouse.sources.store import WarehouseStore
from starhouse.streaming import revenue as stream
from tests.oracle import duckdb_rows

D = dt.datetime


def _orders(spark, *rows):
    """Rows of user, product, order time, landing time, final price and amount."""
    return spark.createDataFrame([(u, p, n, 0.0, 1.0, price, at, landed) for u, p, at, landed, price, n in rows],
                                 schemas.SHOP_ORDERS)


# ---------------------------------------------------------------------------- sequences and buyers

def test_sequences_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    events = [(int(u), int(p), D(2024, 1, 1) + dt.timedelta(days=int(d)))
              for u, p, d in zip(rng.integers(0, 40, 330), rng.integers(0, 5, 330), rng.integers(0, 12, 330))]
    by_user = {}
    for user, item, at in events:
        by_user.setdefault(user, []).append((at, item))

    def follows(rows, wanted):
        last = D(2000, 1, 1)
        for item in wanted:
            last = min((at for at, i in rows if i == item and at > last), default=None)
            if last is None:
                return False
        return True

    def buyers(wanted):
        return sum(follows(rows, wanted) for rows in by_user.values())

    want = {s: (n, n / buyers(s[:-1])) for k in (2, 3, 4, 5) for s in product(range(5), repeat=k) if (n := buyers(s)) >= 12}
    assert max(map(len, want)) > 2
    got = buying.frequent_sequences(spark.createDataFrame(events + events[:50], "user_id long, product_id long, date timestamp_ntz"), 12)
    assert {tuple(r.sequence): (r.buyers, r.share) for r in got.collect()} == want


def test_no_sequence_without_enough_buyers(spark, small):
    none = buying.frequent_sequences(spark.createDataFrame([], "user_id long, product_id long, date timestamp_ntz"))
    assert none.count() == 0 and none.columns == ["sequence", "buyers", "share"]


def test_longer_sequences_exist_only_where_they_are_counted(spark, capsys):
    """Their number grows with the square of a buyer's purchases; lists of products are shuffled instead."""
    bought = [(p, [D(2024, 1, 1 + p)]) for p in range(20)]
    current = spark.createDataFrame([(u, bought, [p], at[0]) for u in range(3) for p, at in bought],
                                    "user_id long, bought array<struct<product_id long, dates array<timestamp_ntz>>>, "
                                    "sequence array<long>, end timestamp_ntz")
    counts = buying.next_products(current, 2)
    counts.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
    assert {(r.sequence[0], r.product_id): r.buyers for r in counts.collect()} == {
        (a, b): 3 for a in range(20) for b in range(a + 1, 20)}


def test_buyers_of_every_span_lie_within_five_percent(spark, small):
    _, exact = duckdb_rows(small, """
        WITH b AS (SELECT DISTINCT user_id, CAST(date_trunc('month', date) AS DATE) AS m FROM shop_orders
                   WHERE date >= TIMESTAMP '2020-01-01' AND date < TIMESTAMP '2031-01-01'),
        m AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM b), (SELECT max(m) FROM b), INTERVAL 1 MONTH)) AS DATE) AS m)
        SELECT x.m, y.m, (SELECT count(DISTINCT user_id) FROM b WHERE b.m BETWEEN x.m AND y.m) FROM m x JOIN m y ON x.m <= y.m""")
    got = {(r.first_month, r.last_month): r.buyers for r in buying.buyers_in_any_period(spark, small).collect()}
    assert got.keys() == {(a, b) for a, b, _ in exact}
    assert all(abs(got[a, b] - n) <= 0.05 * n for a, b, n in exact)


def test_later_orders_change_only_their_own_day(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    first = [(u, 1, D(2024, 1 + u % 2 * 2, 5), D(2024, 4, 1), 1.0, 1) for u in range(50)]
    before = {r.order_day: bytes(r.buyers) for r in buying.add_buyers(store, _orders(spark, *first)).collect()}
    after = buying.add_buyers(WarehouseStore(spark, str(tmp_path)), _orders(spark, (99, 1, D(2024, 3, 5), D(2024, 5, 1), 1.0, 1), first[1]))
    same = {r.order_day for r in after.collect() if bytes(r.buyers) == before[r.order_day]}
    assert same == {dt.date(2024, 1, 5)}
    spans = {(r.first_month.month, r.last_month.month): round(r.buyers) for r in buying.buyers_between_months(after).collect()}
    assert spans == {(1, 1): 25, (1, 2): 25, (1, 3): 51, (2, 2): 0, (2, 3): 26, (3, 3): 26}


# ---------------------------------------------------------------------------- people

def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("days,phones,groups", [(25, 30, 4), (8, 8, 1)])
def test_people_are_grouped_as_by_comparing_all_pairs(spark, days, phones, groups):
    # Names, phones and birth days are made up for this test.
    rng = np.random.default_rng(11)
    names = ["", "a", "li", "ann lee", "anna lee", "josé ruiz", "maria del mar", "maximilian ober"]
    rows = []
    for i in range(260):
        name = list(names[rng.integers(len(names))])
        for _ in range(rng.integers(0, 4)):
            at = int(rng.integers(len(name) + 1))
            name[at:at + int(rng.integers(2))] = [str(rng.choice(list("xé ")))] * int(rng.integers(2))
        rows.append((i, " ".join("".join(name).split()) or None, dt.date(1990, 1, 1) + dt.timedelta(int(rng.integers(days))) if rng.random() < .9 else None,
                     f"555-000-{rng.integers(phones)}" if rng.random() < .9 else None))
    near = {i: set() for i, *_ in rows}
    for i, name, born, phone in rows:
        for j, other, day, number in rows:
            agree = ((name is not None and other is not None and _distance(name, other) <= 2)
                     + (born is not None and born == day) + (phone is not None and phone == number))
            if i != j and agree >= 2:
                near[i].add(j)
    want = {}
    for i in near:
        group, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        if len(group) > 1:
            want[i] = (min(group), len(group), len(near[i]))
    got = people.link_people(spark.createDataFrame(rows, "user_id long, name string, born date, phone string"))
    got = {r.user_id: tuple(r)[1:] for r in got.collect()}
    assert not {i: (got.get(i), want.get(i), rows[i]) for i in {**got, **want} if got.get(i) != want.get(i)}
    assert len({v[0] for v in want.values()}) >= groups


def test_unknown_traits_and_older_exports_dont_count(spark):
    t1, t2 = D(2024, 4, 1), D(2024, 7, 1)
    rows = [(t1, 1, "Old Name", "2125550001", D(1980, 1, 1)), (t2, 1, " ADA  Byron", "(212) 555-0001", D(1980, 5, 1, 6)),
            (t2, 2, "ada byrne", "+1 212-555-0001", D(1900, 1, 1)), (t2, 3, "Ada Byron", None, D(2024, 8, 1)),
            (t2, 4, "Ada Byron", "123", D(2024, 8, 1)), (t2, 5, "", "9", D(1980, 5, 1)), (t2, 5, "", "9", D(1980, 5, 1))]
    got = people.link_people(people.latest_traits(spark.createDataFrame(rows, schemas.USER_SNAPSHOTS))).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 1), (2, 1, 2, 1)]


# ---------------------------------------------------------------------------- repairs


# ---------------------------------------------------------------------------- maintained revenue

def test_late_and_corrected_rows_change_their_month(spark, tmp_path):
    jan, feb = D(2024, 1, 9, 10), D(2024, 2, 9, 10)
    batches = [
        [(1, 5, jan, D(2024, 1, 9, 11), 10.0, 1), (2, 5, jan, D(2024, 1, 9, 11), 7.5, 1), (9, 5, D(1970, 1, 1), jan, 3.0, 1)],
        [(1, 5, jan, D(2024, 1, 9, 11), 10.0, 1), (1, 6, feb, D(2024, 2, 9, 11), 4.25, 2)],
        [(1, 5, jan, D(2024, 3, 1), 8.0, 3), (2, 5, jan, D(2023, 1, 1), 99.0, 9), (3, 5, jan, D(2024, 3, 2), 1.1, 1)],
    ]
    landing, out, seen = str(tmp_path / "landing"), str(tmp_path / "out"), []
    for rows in batches:
        _orders(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
        stream.maintain_monthly_revenue(spark, landing, out).awaitTermination()
        seen.append({r.order_month.month: tuple(r)[1:] for r in stream.monthly_revenue_table(spark, out).collect()})
    assert seen == [{1: (2, 0, 2, 17.5)}, {1: (2, 0, 2, 17.5), 2: (1, 0, 2, 4.25)},
                    {1: (3, 2, 5, 16.6), 2: (1, 0, 2, 4.25)}]
    at_once = str(tmp_path / "once")
    stream.maintain_monthly_revenue(spark, landing, at_once).awaitTermination()
    assert Counter(stream.monthly_revenue_table(spark, at_once).collect()) == Counter(
        stream.monthly_revenue_table(spark, out).collect())
    assert stream.monthly_revenue_table(spark, str(tmp_path / "new")).where(F.col("orders") > 0).isEmpty()


def test_buyers_are_counted_at_every_level_without_a_row_for_each(spark):
    """Made-up visits: buyer 1 comes on two weekdays and in two months, buyer 2 once."""
    visits = spark.createDataFrame([(1, 2024, 1, 1, "none"), (1, 2024, 1, 7, "other"), (1, 2024, 2, 1, "none"), (2, 2024, 2, 1, "0-5")],
                                   "user_id long, year int, month int, weekday int, band string")
    levels = revenue.buyers_by_level(visits)
    got = {tuple(r)[:4]: r.buyers for r in levels.collect()}
    assert got[None, None, None, None] == got[2024, None, None, None] == got[2024, 2, 1, None] == 2
    assert got[2024, 1, None, None] == got[None, None, 7, "other"] == got[None, None, None, "none"] == 1
    assert (2024, 2, 7, None) not in got
