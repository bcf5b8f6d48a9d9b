"""Assigning cars to requests and pairing requests equal brute force over all pairs. All points are made up."""

from __future__ import annotations

import datetime
import random

import pytest

from cabflow.operators.dispatch import assign_nearest_first
from cabflow.operators.numbering import numbered
from cabflow.operators.sharing import MAX_DETOUR_M, MAX_WAIT_S, best_partners
from test_search import haversine

STAND = (40.752731, -73.977602)


def somewhere(rnd: random.Random, spread: float) -> tuple[float, float]:
    return 40.7 + rnd.random() * spread, -73.95 + rnd.random() * spread


def greedy(requests, cars):
    """Distances of the pairs taken nearest first."""
    pairs = sorted((haversine(lat, lon, clat, clon), r, c) for r, lat, lon, radius in requests for c, clat, clon in cars
                   if haversine(lat, lon, clat, clon) <= radius)
    taken, out = set(), []
    for d, r, c in pairs:
        if ("r", r) not in taken and ("c", c) not in taken:
            taken |= {("r", r), ("c", c)}
            out.append(d)
    return out


@pytest.mark.parametrize("n_cars,spread", [(150, 0.1), (40, 0.02), (0, 0.1)])
def test_assignment_equals_taking_pairs_in_order(spark, n_cars, spread):
    rnd = random.Random(n_cars)
    requests = [(i, *(STAND if i % 3 == 0 else somewhere(rnd, spread)), rnd.choice([400.0, 3000.0, 16093.44])) for i in range(90)]
    cars = [(f"c{i:03d}", *(STAND if i % 4 == 0 else somewhere(rnd, spread))) for i in range(n_cars)]
    got = assign_nearest_first(spark.createDataFrame(requests, "request_id bigint, lat double, lon double, radius_m double"),
                               spark.createDataFrame(cars, "doc_id string, lat double, lon double")).collect()
    assert len({r.request_id for r in got}) == len({r.doc_id for r in got}) == len(got)
    place, at = {r[0]: r for r in requests}, {c[0]: c for c in cars}
    for r in got:
        _, lat, lon, radius = place[r.request_id]
        assert abs(haversine(lat, lon, *at[r.doc_id][1:]) - r.distance_m) < 1e-3 and r.distance_m <= radius
    want = greedy(requests, cars)
    assert len(got) == len(want)
    assert all(abs(a - b) < 1e-3 for a, b in zip(sorted(r.distance_m for r in got), sorted(want)))


def test_few_requests_are_left_to_ask_and_be_refused(spark, monkeypatch):
    """Rounds of asking keep all known pairs, so nearly all requests must be settled before them."""
    from cabflow.operators import dispatch
    left = []
    monkeypatch.setattr(dispatch, "_flows", lambda asking, free, real=dispatch._flows: left.append(asking.count()) or real(asking, free))
    rnd = random.Random(4)
    requests = [(i, *somewhere(rnd, 0.1), rnd.choice([400.0, 3000.0])) for i in range(800)]
    cars = [(f"c{i:04d}", *somewhere(rnd, 0.1)) for i in range(1200)]
    got = assign_nearest_first(spark.createDataFrame(requests, "request_id bigint, lat double, lon double, radius_m double"),
                               spark.createDataFrame(cars, "doc_id string, lat double, lon double")).collect()
    want = greedy(requests, cars)
    assert len(got) == len(want)
    assert all(abs(a - b) < 1e-3 for a, b in zip(sorted(r.distance_m for r in got), sorted(want)))
    assert left[0] < 200


def test_partners_equal_all_pairs(spark):
    rnd = random.Random(8)
    start = datetime.datetime(2016, 10, 3, 23, 30)
    rows = [(i, start + datetime.timedelta(seconds=rnd.randrange(4) * 900 + rnd.random()),
             *(STAND if i % 3 == 0 else somewhere(rnd, 0.04)), *(STAND if i % 5 == 0 else somewhere(rnd, 0.04))) for i in range(300)]
    frame = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp_ntz, pickup_latitude double, "
                                  "pickup_longitude double, dropoff_latitude double, dropoff_longitude double")
    got = {r.request_id: (r.partner_id, r.pickup_m, r.dropoff_m) for r in best_partners(frame).collect()}
    want = {}
    for a in rows:
        found = []
        for b in rows:
            if a[0] != b[0] and abs((a[1] - b[1]).total_seconds()) <= MAX_WAIT_S:
                p, d = haversine(*a[2:4], *b[2:4]), haversine(*a[4:6], *b[4:6])
                if p <= MAX_DETOUR_M and d <= MAX_DETOUR_M:
                    found.append((p + d, b[0], p, d))
        if found:
            want[a[0]] = min(found)
    assert got.keys() == want.keys() and len(want) > 100
    for i, (total, partner, p, d) in want.items():
        assert abs(got[i][1] + got[i][2] - total) < 1e-6
        assert got[i][0] == partner


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 as a", "'x' as b").repartition(13)
    got = numbered(rows, ["a", "id"]).orderBy("number").collect()
    assert [r.number for r in got] == list(range(1, 1001))
    assert [(r.a, r.id) for r in got] == sorted((i % 7, i) for i in range(1000))
