"""Approximate jobs stay within their stated error of exact answers computed here."""

from __future__ import annotations

import bisect

import pandas as pd

from cabflow.functions.geo import SERVICE_AREA
from cabflow.plans import history, messages, serving


def share_at_or_below(values, v):
    values = sorted(values)
    return bisect.bisect_right(values, v) / len(values)


def is_quantile(values, v, p, eps):
    """v is a p-quantile within eps: at most p + eps of values lie below v, at least p - eps at or below.

    With repeated values the share at or below the exact quantile can jump past p + eps,
    so ties are allowed for.
    """
    values = sorted(values)
    below = bisect.bisect_left(values, v) / len(values)
    at_or_below = bisect.bisect_right(values, v) / len(values)
    return below <= p + eps and at_or_below >= p - eps


def test_duration_percentiles(spark, medium):
    clean = history.clean_history_trips(spark, medium).toPandas()
    got = history.duration_percentiles_by_hour(spark, medium).toPandas()
    for r in got.itertuples():
        hour = clean[clean.pick_up_hour == r.pick_up_hour].time_delta.tolist()
        assert r.trips == len(hour)
        assert is_quantile(hour, r.p50_minutes, 0.5, 0.01)
        assert is_quantile(hour, r.p90_minutes, 0.9, 0.01)


def test_event_lag_percentiles(spark, medium):
    dec = messages.decoded_messages(spark, medium).where("timestamp IS NOT NULL").toPandas()
    dec["lag"] = (dec.log_time - dec.timestamp).dt.total_seconds()
    for r in messages.event_lag_percentiles(spark, medium).toPandas().itertuples():
        lags = dec[dec.topic == r.topic].lag.tolist()
        assert r.messages == len(lags) and r.late_messages == sum(x > 60 for x in lags)
        assert is_quantile(lags, r.p50_lag, 0.5, 0.005)
        assert is_quantile(lags, r.p99_lag, 0.99, 0.005)


def test_distinct_pickup_cells(spark, medium):
    clean = history.clean_history(spark, medium, keep=["pickup_datetime"]).toPandas()
    clean["month"] = clean.pickup_datetime.dt.to_period("M")
    clean["cy"] = (clean.pickup_latitude * 1e6).round().floordiv(1000)
    clean["cx"] = (clean.pickup_longitude * 1e6).round().floordiv(1000)
    exact = clean.groupby("month").apply(lambda g: len(set(zip(g.cy, g.cx))), include_groups=False)
    got = history.distinct_pickup_cells(spark, medium).toPandas()
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact[pd.Period(r.month, "M")]
        assert abs(r.cells - e) <= 0.05 * e


def test_sloppy_radius(spark, medium):
    exact = {r.doc_id: r.distance_m for r in serving.radius_filter_documents(spark, medium, radius_m=1e12).collect()}
    got = {r.doc_id: r.distance_m for r in serving.radius_search_sloppy(spark, medium).collect()}
    radius = serving.SAMPLE_RADIUS_M
    for doc, d in exact.items():
        if d < radius * 0.995:
            assert doc in got
        if d > radius * 1.005:
            assert doc not in got
    for doc, d in got.items():
        assert abs(d - exact[doc]) <= 0.005 * exact[doc]
    assert SERVICE_AREA.lat_min == 40.0
