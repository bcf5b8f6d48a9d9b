"""Forecasts, travel times and arranged tables against plain Python. All trips are made up."""

from __future__ import annotations

import datetime as dt
import heapq
import random

from cabflow.operators.arrange import files_near, search_arranged, write_by_place, file_extents
from cabflow.operators.city import travel_minutes, weekly_forecast
from cabflow.operators.search import within_radius

START = dt.datetime(2013, 6, 24)


def test_forecast_repeats_repeating_weeks_and_ignores_later_pickups(spark):
    rows = [(START - dt.timedelta(weeks=w) + dt.timedelta(hours=h, minutes=5 * k), 40.755, -73.985)
            for w in range(1, 6) for h in (0, 30, 167) for k in range(h % 7 + 1)]
    later = [(START + dt.timedelta(hours=30), 40.755, -73.985), (START + dt.timedelta(hours=3), 40.5, -73.5)]
    schema = "pickup_datetime timestamp_ntz, pickup_latitude double, pickup_longitude double"
    got = weekly_forecast(spark.createDataFrame(rows + later, schema), "2013-06-24 00:00:00").collect()
    assert len(got) == 168 and {r.hour_start for r in got} == {START + dt.timedelta(hours=h) for h in range(168)}
    for r in got:
        h = int((r.hour_start - START).total_seconds() // 3600)
        assert abs(r.expected - (h % 7 + 1 if h in (0, 30, 167) else 0)) < 1e-9
        assert r.trips == (h == 30)
    alone = weekly_forecast(spark.createDataFrame(rows, schema), "2013-06-24 00:00:00")
    assert {(r.hour_start, r.expected) for r in alone.collect()} == {(r.hour_start, r.expected) for r in got}


def test_travel_times_equal_dijkstra(spark):
    rnd = random.Random(2)
    cells = [(y, x) for y in range(5) for x in range(5)]
    flows = [(*a, *b, rnd.randrange(3, 9), rnd.random() * 30) for a in cells for b in rnd.sample(cells, 4)]
    links = {}
    for ay, ax, by, bx, trips, minutes in flows:
        if trips >= 5 and (ay, ax) != (by, bx):
            links.setdefault((ay, ax), {})[by, bx] = minutes
    best, queue = {}, [(0.0, (2, 2))]
    while queue:
        t, c = heapq.heappop(queue)
        if c not in best:
            best[c] = t
            for n, m in links.get(c, {}).items():
                heapq.heappush(queue, (t + m, n))
    frame = spark.createDataFrame(flows, "from_y int, from_x int, to_y int, to_x int, trips bigint, mean_minutes double")
    got = {(r.cell_y, r.cell_x): r for r in travel_minutes(frame, 2, 2, 5).collect()}
    assert got.keys() == best.keys()
    assert all(abs(got[c].minutes - t) < 1e-9 and got[c].direct_minutes == links.get((2, 2), {}).get(c) for c, t in best.items())


def test_search_reads_few_files_of_an_arranged_table(spark, medium, scratch):
    from cabflow.plans.serving import current
    docs = current(spark, medium, "stream_cars").select("doc_id", "pick_location").persist()
    write_by_place(docs, scratch, 64)
    extents = file_extents(spark, scratch).persist()
    total = docs.count()
    sizes = {r.file: r.documents for r in extents.collect()}
    assert len(sizes) <= 64 and sum(sizes.values()) == total and max(sizes.values()) <= 2 * -(-total // 64)
    assert spark.read.parquet(f"{scratch}/documents").exceptAll(docs).count() == 0
    read, matching = 0, 0
    for r in docs.orderBy("doc_id").limit(12).collect():
        at = (r.pick_location.lat, r.pick_location.lon, 500.0)
        found = search_arranged(spark, scratch, extents, *at)
        want = within_radius(docs, *at)
        assert sorted(x.doc_id for x in found.collect()) == sorted(x.doc_id for x in want.collect())
        read += sum(sizes[f] for f in files_near(extents, *at))
        matching += want.count()
    assert read <= 2 * matching + 12 * total / 10
