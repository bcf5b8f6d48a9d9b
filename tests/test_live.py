"""Live jobs correct earlier results: their outcome is that of one pass over everything, in any order of arrival."""

from __future__ import annotations

import datetime as dt
import json
import random


from cabflow.schemas import DOCUMENT_SCHEMA, ENVELOPE_SCHEMA
from cabflow.session import job_dir
from cabflow.streaming import live

T0 = dt.datetime(2016, 10, 3, 23, 40)
STAND = (40.752731, -73.977602)


def write_in_parts(spark, rows, schema, path, parts, seed):
    """Land rows as several files of one table, in random order."""
    rows = rows[:]
    random.Random(seed).shuffle(rows)
    for k in range(parts):
        frame = spark.createDataFrame(rows[k::parts], schema).coalesce(1)
        frame.write.mode("append").parquet(path)


def made_up_events(rnd):
    """Made-up messages and requests around midnight, a third of them at one stand."""
    def place(i):
        return STAND if i % 3 == 0 else (40.7 + rnd.random() * 0.1, -73.99 + rnd.random() * 0.1)
    cars, requests = [], []
    for i in range(240):
        at, (lat, lon) = T0 + dt.timedelta(seconds=rnd.randrange(3000)), place(i)
        value = json.dumps({"timestamp": at.isoformat(sep=" ") + ".000", "pickup_latitude": lat, "pickup_longitude": lon})
        cars.append((("cars" if i % 5 else "users"), i % 4, 1_000_000 + i, at, value))
    for i in range(60):
        at, (lat, lon) = T0 + dt.timedelta(seconds=rnd.randrange(3600)), place(i)
        row = (i, at, lat, lon, 40.75, -73.9, rnd.choice(["500 m", "2km", None]), rnd.choice([None, 0, 1, 4]))
        requests += [row] * (1 + (i % 10 == 0))
    return cars, requests


def test_totals_equal_a_recount_after_every_batch(spark, small, scratch):
    log = [tuple(r) for r in spark.read.parquet(f"{small}/trip_documents.parquet").collect()]
    # Made up for the test: a newer write that moves a document to another table, and one without a distance.
    moved = log[0][:2] + (log[0][2] + 10 ** 9,) + log[0][3:]
    log += [("stream_users", *moved[1:]), (*log[1][:2], log[1][2] + 10 ** 9, *log[1][3:6], None, *log[1][7:])]
    random.Random(1).shuffle(log)
    third = len(log) // 3
    for k in range(3):
        part = log[k * third:(k + 1) * third] if k < 2 else log[2 * third:]
        spark.createDataFrame(part, DOCUMENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/trip_documents.parquet")
        totals = live.stream_dashboard_totals(spark, scratch).collect()
        newest = {}
        for row in log[:(k + 1) * third] if k < 2 else log:
            if row[1] not in newest or row[2] > newest[row[1]][2]:
                newest[row[1]] = row
        assert sum(r.documents for r in totals) == len(newest)
        for topic in ("stream_cars", "stream_users"):
            mine = [r for r in newest.values() if r[0] == topic]
            assert sum(r.documents for r in totals if r.topic == topic) == len(mine)
            assert abs(sum(r.distance_sum or 0 for r in totals if r.topic == topic) - sum(r[6] or 0 for r in mine)) < 1e-6
            assert sum(r.distance_count for r in totals if r.topic == topic) == sum(r[6] is not None for r in mine)


def test_documents_share_entries_of_the_state(spark, scratch):
    """An entry costs far more than a document, so their number does not grow with the documents (made up here)."""
    docs = [{"topic": "stream_cars", "doc_id": f"c{i}", "version": 1, "doc_type": "car", "timestamp": T0,
             "pick_location": {"lat": None, "lon": -73.9}, "trip_distance": None if i % 2 else 1.5} for i in range(3000)]
    docs += [dict(d, version=2, topic="stream_users", trip_distance=2.0) for d in docs[:10]]
    spark.createDataFrame(docs, DOCUMENT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/trip_documents.parquet")
    totals = {r.topic: (r.cell_y, r.documents, r.distance_count, r.distance_sum) for r in live.stream_dashboard_totals(spark, scratch).collect()}
    assert totals == {"stream_cars": (None, 2990, 1495, 2242.5), "stream_users": (None, 10, 10, 20.0)}
    state = spark.read.format("statestore").load(f"{job_dir(spark, 'stream_dashboard_totals', scratch)}/checkpoint")
    assert 0 < state.count() <= live.STATE_ENTRIES < 3000


def test_a_late_event_joins_two_spells(spark, scratch):
    def event(i, minute):
        at = T0 + dt.timedelta(minutes=minute)
        value = json.dumps({"timestamp": at.isoformat(sep=" ") + ".000", "pickup_latitude": STAND[0], "pickup_longitude": STAND[1]})
        return ("cars", 0, i, at, value)
    path = f"{scratch}/topic_messages.parquet"
    spark.createDataFrame([event(1, 0), event(2, 16), event(3, 40)], ENVELOPE_SCHEMA).write.parquet(path)
    assert sorted(r.events for r in live.stream_pickup_spells(spark, scratch).collect()) == [1, 1, 1]
    spark.createDataFrame([event(4, 9), event(5, 50)], ENVELOPE_SCHEMA).write.mode("append").parquet(path)
    got = sorted((r.spell_start, r.spell_end, r.events) for r in live.stream_pickup_spells(spark, scratch).collect())
    at = [T0 + dt.timedelta(minutes=m) for m in (0, 16, 40, 50)]
    # Ten minutes are a gap; nine are not.
    assert got == [(at[0], at[1], 3), (at[2], at[2], 1), (at[3], at[3], 1)]
