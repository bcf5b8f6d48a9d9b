"""Historical trips: typing raw text rows and the batch cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cabflow.functions.geo import SERVICE_AREA, Box, in_box
from cabflow.functions.rows import evaluate_once
from cabflow.functions.time import seconds_between
from cabflow.functions.text import (parse_double, parse_int, parse_money,
                                    parse_trip_time, trimmed)
from cabflow.schemas import (COUNT_COLUMNS, MONEY_COLUMNS, NUMBER_COLUMNS,
                             TIME_COLUMNS, TRIP_COLUMNS)

#: Columns a trip needs to be complete: both times and all four coordinates.
COMPLETE_COLUMNS = ["pickup_datetime", "dropoff_datetime", "pickup_longitude",
                    "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

#: Zero-based file positions of the columns cleaning reads: both times, passengers
#: and the four coordinates.
CLEANING_POSITIONS = [1, 2, 3, 5, 6, 9, 10]


def by_position(columns: list[str], positions: list[int]) -> list[str]:
    """Names of the columns at the given zero-based file positions."""
    return [columns[i] for i in positions]

#: Shortest trip kept, in minutes (strictly longer).
MIN_MINUTES = 1.0

#: Feature table of the duration model, in order.
FEATURE_COLUMNS = ["pick_up_hour", "passenger_count", "pickup_longitude", "pickup_latitude",
                   "dropoff_longitude", "dropoff_latitude", "time_delta"]


def typed_field(name: str, text: Column) -> Column:
    """Type one raw trip field by its column's rule."""
    if name in TIME_COLUMNS:
        return parse_trip_time(text)
    if name in COUNT_COLUMNS:
        return parse_int(text)
    if name in NUMBER_COLUMNS:
        return parse_double(text)
    if name in MONEY_COLUMNS:
        return parse_money(text)
    return trimmed(text)


def type_trips(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type raw text trip rows: one output row per input row, nulls for anything unparseable.

    ``keep`` names extra input columns carried through unchanged (such as a file
    name and line number).
    """
    return raw.select(*(keep or []), *[typed_field(c, F.col(c)).alias(c) for c in TRIP_COLUMNS])


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Signed wall-clock minutes between two zone-free times, rounded to a 32-bit float.

    The result passes through float precision, as the published model label does,
    so 61 seconds is 1.0166666507720947 minutes.
    """
    return (seconds_between(start, end) / 60.0).cast("float").cast("double")


def is_complete() -> Column:
    cond = F.lit(True)
    for c in COMPLETE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def pickup_in_box(box: Box = SERVICE_AREA) -> Column:
    return in_box("pickup_latitude", "pickup_longitude", box)


def dropoff_in_box(box: Box = SERVICE_AREA) -> Column:
    return in_box("dropoff_latitude", "dropoff_longitude", box)


def cleaning_stages(box: Box = SERVICE_AREA) -> list[tuple[str, Column]]:
    """The batch cleaning rules, in order, as (stage name, predicate)."""
    return [
        ("complete", is_complete()),
        ("pickup_in_box", pickup_in_box(box)),
        ("dropoff_in_box", dropoff_in_box(box)),
        ("longer_than_minute",
         F.coalesce(duration_minutes("pickup_datetime", "dropoff_datetime") > MIN_MINUTES,
                    F.lit(False))),
    ]


def typed_columns(typed: DataFrame, columns: list[str]) -> DataFrame:
    """Just ``columns`` of typed rows, each parsed once per row.

    Filters on parsed columns then run on the parsed values instead of being
    pushed into the scan side, where each reference would parse the text again.
    """
    return evaluate_once(typed, [], {c: F.col(c) for c in dict.fromkeys(columns)})


def clean_trips(typed: DataFrame, box: Box = SERVICE_AREA, keep: list[str] | None = None,
                default_passengers: int = 1) -> DataFrame:
    """Apply the batch cleaning rules and build the feature table.

    Keeps rows with both times and four coordinates, pickup and drop-off strictly
    inside ``box`` and a duration above one minute.  Repeated rows stay repeated.
    Output: pick_up_hour, passenger_count (null becomes ``default_passengers``),
    the four coordinates and time_delta in minutes, plus ``keep`` columns.
    """
    typed = typed_columns(typed, by_position(TRIP_COLUMNS, CLEANING_POSITIONS) + (keep or []))
    cond = F.lit(True)
    for _, predicate in cleaning_stages(box):
        cond = cond & predicate
    return typed.where(cond).select(
        *(keep or []),
        F.hour("pickup_datetime").alias("pick_up_hour"),
        F.coalesce(F.col("passenger_count"), F.lit(default_passengers)).alias("passenger_count"),
        "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
        duration_minutes("pickup_datetime", "dropoff_datetime").alias("time_delta"),
    )


def cleaning_funnel(typed: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Rows remaining after each cleaning stage, in one scan and one global aggregate."""
    typed = typed_columns(typed, COMPLETE_COLUMNS)
    stages = cleaning_stages(box)
    sums = [F.count(F.lit(1)).alias("s1")]
    cond = F.lit(True)
    for i, (_, predicate) in enumerate(stages, start=2):
        cond = cond & predicate
        sums.append(F.count(F.when(cond, F.lit(1))).alias(f"s{i}"))
    names = ["input"] + [name for name, _ in stages]
    stack = ", ".join(f"{i}, '{n}', s{i}" for i, n in enumerate(names, start=1))
    return (typed.agg(*sums)
            .selectExpr(f"stack({len(names)}, {stack}) as (step, stage, rows)")
            .select(F.col("step").cast("int"), "stage", F.col("rows").cast("bigint")))


def repeated_rows(raw: DataFrame, columns: list[str] = TRIP_COLUMNS) -> DataFrame:
    """Distinct row contents occurring at least twice, with their number of copies.

    Grouping is exact on the stored text; two nulls compare equal.  The count is
    combined map-side, so a hot row content never lands whole on one task.
    """
    return (raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))
