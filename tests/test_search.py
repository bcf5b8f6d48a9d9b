"""Radius search: the exact many-point search equals brute force, and one-point search ignores its box."""

from __future__ import annotations

import datetime
import math
import random
import threading

import pytest
from pyspark.sql import functions as F

from cabflow.functions.geo import EARTH_RADIUS_M, HALF_CIRCUMFERENCE_M, enclosing_box
from cabflow.operators.search import nearest_within_radius, within_radius


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def brute_force(probes, cands):
    out = []
    for pid, lat, lon, radius, hits in probes:
        found = sorted((haversine(lat, lon, clat, clon), doc) for doc, clat, clon in cands)
        found = [(d, doc) for d, doc in found if d <= radius][:max(hits, 0)]
        out += [(pid, i + 1, doc, d) for i, (d, doc) in enumerate(found)]
    return sorted(out)


def test_many_point_search_equals_brute_force(spark):
    rnd = random.Random(3)
    stand = (40.752731, -73.977602)
    # Made-up cars: a third at one stand, the rest scattered, plus far-away points.
    cands = [(f"c{i:04d}", *stand) for i in range(120)]
    cands += [(f"d{i:04d}", 40.6 + rnd.random() * 0.3, -74.0 + rnd.random() * 0.3) for i in range(240)]
    cands += [("far1", 0.0, 0.0), ("far2", 51.5, -0.1), ("pole", 89.999, 10.0),
              ("east", 10.0, 179.999), ("west", 10.0, -179.999)]
    probes = [(i, 40.6 + rnd.random() * 0.3, -74.0 + rnd.random() * 0.3,
               rnd.choice([300.0, 800.0, 2000.0, 16093.44]), rnd.choice([0, 1, 3, 5]))
              for i in range(60)]
    probes += [(100, *stand, 500.0, 4), (101, stand[0], stand[1] + 0.001, 16093.44, 2),
               (102, 0.001, 0.001, 1e7, 2), (103, 89.99, -170.0, 3000.0, 1),
               (104, 10.0, 179.9995, 500.0, 2), (105, 10.0, -179.9995, 500.0, 2)]
    pdf = spark.createDataFrame(probes, "probe_id bigint, lat double, lon double, radius_m double, hits int")
    cdf = spark.createDataFrame(cands, "doc_id string, lat double, lon double")
    got = sorted((r.probe_id, r.rank, r.doc_id, r.distance_m)
                 for r in nearest_within_radius(pdf, cdf).collect())
    exp = brute_force(probes, cands)
    assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in exp]
    assert all(abs(g[3] - e[3]) < 1e-6 for g, e in zip(got, exp))


@pytest.mark.parametrize("radius_m,hits", [(16093.44, 3), (HALF_CIRCUMFERENCE_M, 1), (4000.0, 1)])
def test_probes_beside_a_crowded_area_meet_only_its_edge(spark, monkeypatch, radius_m, hits):
    """Made-up cars fill a square; probes lie a few kilometres west of it, as across a river."""
    from cabflow.operators import search
    sent = []
    monkeypatch.setattr(search, "cells_in_reach", lambda *a, real=search.cells_in_reach: sent.append((real(*a), a[1])) or sent[-1][0])
    rnd = random.Random(6)
    cands = [(f"c{i:05d}", 40.7 + rnd.random() * 0.05, -73.99 + rnd.random() * 0.05) for i in range(6000)]
    probes = [(i, 40.7 + rnd.random() * 0.05, -74.05 - rnd.random() * 0.01, radius_m, hits) for i in range(40)]
    found = nearest_within_radius(spark.createDataFrame(probes, "probe_id bigint, lat double, lon double, radius_m double, hits int"),
                                  spark.createDataFrame(cands, "doc_id string, lat double, lon double"))
    assert sorted((r.probe_id, r.rank, r.doc_id) for r in found.collect()) == [row[:3] for row in brute_force(probes, cands)]
    near, docs = sent[0]
    assert near.join(docs, ["y", "x"]).count() < 40 * 300


def test_a_probe_among_documents_visits_few_tiles(spark, monkeypatch):
    """Made-up cars and probes fill the same square."""
    from cabflow.operators import search
    sent = []
    monkeypatch.setattr(search, "cells_in_reach", lambda *a, real=search.cells_in_reach: sent.append(real(*a)) or sent[-1])
    place = [(40.7 + F.rand(seed) * 0.05).alias("lat") for seed in (1, 2)], [(-73.99 + F.rand(seed) * 0.05).alias("lon") for seed in (3, 4)]
    cands = spark.range(20000).select(F.concat(F.lit("c"), "id").alias("doc_id"), place[0][0], place[1][0])
    probes = spark.range(2000).select(F.col("id").alias("probe_id"), place[0][1], place[1][1], F.lit(16093.44).alias("radius_m"), F.lit(1).alias("hits"))
    assert nearest_within_radius(probes, cands).count() == 2000
    assert sent[0].count() < 2 * 2000


def crowded_tables(spark, folder):
    """Made-up cars and requests that fill the same square."""
    from cabflow.schemas import DOCUMENT_SCHEMA, REQUEST_SCHEMA
    at = F.lit(datetime.datetime(2016, 10, 3, 12)).cast("timestamp_ntz")
    lat, lon = 40.7 + F.rand(1) * 0.05, -73.99 + F.rand(2) * 0.05
    car = {"topic": F.lit("stream_cars"), "doc_id": F.concat(F.lit("c"), "id"), "version": F.lit(1), "doc_type": F.lit("car"),
           "timestamp": at, "pick_location": F.struct(lat.alias("lat"), lon.alias("lon"))}
    request = {"request_id": F.col("id"), "requested_at": at, "pickup_latitude": 40.7 + F.rand(3) * 0.05,
               "pickup_longitude": -73.99 + F.rand(4) * 0.05, "search_radius": F.lit("10 miles")}
    for name, rows, schema, values in (("trip_documents", 20000, DOCUMENT_SCHEMA, car), ("ride_requests", 8000, REQUEST_SCHEMA, request)):
        (spark.range(rows).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
         .coalesce(1).write.parquet(f"{folder}/{name}.parquet"))


def written_mb(spark, job, folder):
    """MB that the tasks of a job hold on local disks at most."""
    def on_disk():
        files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size())) / 1e6

    def watch():
        while not done.wait(0.2):
            seen.append(on_disk())
    seen, done = [on_disk()], threading.Event()
    watcher = threading.Thread(target=watch)
    watcher.start()
    try:
        job(spark, folder).write.format("noop").mode("overwrite").save()
    finally:
        done.set()
        watcher.join()
    return max(*seen, on_disk()) - seen[0]


def test_nearest_cars_are_found_with_little_disk(spark, scratch):
    from cabflow.plans.requests import nearest_car_per_request
    crowded_tables(spark, scratch)
    assert written_mb(spark, nearest_car_per_request, scratch) < 10


def test_unserved_requests_are_found_with_little_disk(spark, scratch):
    from cabflow.plans.requests import unserved_requests
    crowded_tables(spark, scratch)
    assert written_mb(spark, unserved_requests, scratch) < 10


def test_many_point_search_plan_has_no_cartesian_product(spark):
    pdf = spark.createDataFrame([(1, 40.7, -73.9, 500.0, 2)], "probe_id bigint, lat double, lon double, radius_m double, hits int")
    cdf = spark.createDataFrame([("a", 40.7, -73.9)], "doc_id string, lat double, lon double")
    plan = nearest_within_radius(pdf, cdf)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan


def test_box_prefilter_changes_nothing(spark, medium):
    docs = spark.read.parquet(f"{medium}/trip_documents.parquet")
    for radius in [100.0, 1609.344, 16093.44, 50000.0]:
        with_box = within_radius(docs, 40.74861, -73.98441, radius).select("doc_id", "version")
        without = within_radius(docs, 40.74861, -73.98441, radius, prefilter=False).select("doc_id", "version")
        assert sorted(with_box.collect()) == sorted(without.collect())


def test_box_prefilter_reaches_the_scan(spark, medium):
    docs = spark.read.parquet(f"{medium}/trip_documents.parquet")
    plan = within_radius(docs, 40.74861, -73.98441, 16093.44)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "pick_location.lat" in plan


def test_enclosing_box_contains_circle():
    rnd = random.Random(5)
    for _ in range(2000):
        lat, lon = rnd.uniform(-80, 80), rnd.uniform(-179, 179)
        r = rnd.choice([10.0, 1000.0, 16093.44, 200000.0])
        box = enclosing_box(lat, lon, r)
        b = rnd.uniform(0, 2 * math.pi)
        d = r / EARTH_RADIUS_M
        p1 = math.radians(lat)
        p2 = math.asin(math.sin(p1) * math.cos(d) + math.cos(p1) * math.sin(d) * math.cos(b))
        l2 = math.radians(lon) + math.atan2(math.sin(b) * math.sin(d) * math.cos(p1),
                                            math.cos(d) - math.sin(p1) * math.sin(p2))
        plat, plon = math.degrees(p2), math.degrees(l2)
        assert box.lat_min <= plat <= box.lat_max
        if box.lon_min is not None:
            assert box.lon_min <= plon <= box.lon_max


def test_polar_probe_covers_few_cells(spark):
    from cabflow.operators.search import covering_cells
    probes = spark.createDataFrame([(1, 89.999, 10.0, 500.0, 1), (2, 0.0, 179.9999, 500.0, 1)],
                                   "probe_id bigint, lat double, lon double, radius_m double, hits int")
    counts = {r.probe_id: r["count"] for r in covering_cells(probes, 500.0, 500.0 / 111195.08)
              .groupBy("probe_id").count().collect()}
    assert counts[1] < 50 and counts[2] < 50
