"""Occupancy, referrals, product rules, population estimates and redelivered logs against brute force."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pandas as pd
import pytest

from ridgeline.plans import census, club, retail
from tests.oracle import assert_same


def test_population_estimates(spark, data_dir):
    assert_same(census.census_population_estimates(spark, data_dir), census.POPULATION_ESTIMATES_SQL, data_dir)


def test_peak_occupancy(spark):
    rnd, half = random.Random(1), dt.timedelta(minutes=30)
    start = dt.datetime(2023, 1, 1)
    rows = [(i, rnd.randint(0, 2), start + dt.timedelta(minutes=rnd.randrange(0, 3000, 10)), rnd.choice([None, 0, 1, 2, 3, 60])) for i in range(60)]
    found = {(r.facid, r.day): (r.peak, r.peak_start, r.busy_hours) for r in club.peak_occupancy(
        spark.createDataFrame(rows + rows[:9], "bookid long, facid int, starttime timestamp_ntz, slots int")).collect()}
    want = {}
    for facid in range(3):
        for day in range(6):
            minutes = [start + dt.timedelta(days=day, minutes=m) for m in range(0, 1440, 10)]
            held = [sum(bool(f == facid and s and t <= m < t + s * half) for _, f, t, s in rows) for m in minutes]
            if any(held):
                want[facid, minutes[0].date()] = max(held), minutes[held.index(max(held))], pytest.approx(sum(h > 0 for h in held) / 6)
    assert found == want


def test_referral_chains(spark):
    rnd = random.Random(2)
    up = {i: i - 1 for i in range(1, 70)} | {i: rnd.choice([None, -5, rnd.randrange(i)]) for i in range(70, 150)} | {0: None}
    up |= {200: 202, 201: 200, 202: 201, 203: 201, 204: 203, 205: 205, 206: 205}
    above = {}
    for i in up:
        seen, at = [], i
        while up.get(at) in up and up[at] not in seen:
            at = up[at]
            seen.append(at)
        above[i] = seen, None if up.get(at) in up else at
    want = {i: (root, None if root is None else len(seen), sum(p == i and c != i for c, p in up.items()), sum(i in s and c != i for c, (s, _) in above.items()))
            for i, (seen, root) in above.items()}
    found = club.referral_chains(spark.createDataFrame(list(up.items()), "memid long, recommendedby long"))
    assert {r.memid: (r.root_memid, r.depth, r.direct, r.total) for r in found.collect()} == want


def test_product_associations(spark, data_dir):
    lines = pd.read_parquet(f"{data_dir}/store_orders.parquet")
    baskets = [frozenset(g) for _, g in lines.groupby("order_id")["sub_category"]]
    counts = defaultdict(int)
    for b in baskets:
        for size in range(1, len(b) + 1):
            for items in itertools.combinations(sorted(b), size):
                counts[items] += 1
    n, want = len(baskets), {}
    for items, c in counts.items():
        for one in items if len(items) > 1 and c >= 0.002 * n else ():
            rest = tuple(x for x in items if x != one)
            want[rest, one] = c, pytest.approx(c / n), pytest.approx(c / counts[rest]), pytest.approx(c / counts[rest] / (counts[one,] / n))
    found = retail.retail_product_associations(spark, data_dir, 0.002).collect()
    assert len(found) == len(want) and {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in found} == want
