"""Trip event messages: decoding, stream cleaning rules, routing and encoding.

All keys are read as text.  Bare numbers are quoted first, so they keep the exact text
they were written with and read like quoted ones.  Key order does not matter, extra keys
are ignored, and of a repeated key the last value counts.  A value that is not one
complete JSON object is marked malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cabflow.functions.geo import SERVICE_AREA, Box, in_box
from cabflow.functions.rows import evaluate_once
from cabflow.functions.time import seconds_between
from cabflow.functions.text import (format_event_time, format_trip_time, parse_double,
                                    parse_event_time, parse_integral, parse_money,
                                    parse_trip_time)
from cabflow.schemas import (COUNT_COLUMNS, EVENT_KEYS, MONEY_COLUMNS, NUMBER_COLUMNS,
                             TIME_COLUMNS, TRIP_COLUMNS)

#: Source topic of trip events to the serving table its clean events go to.
DEFAULT_ROUTES = {"cars": "stream_cars", "users": "stream_users"}

#: Reasons a message is rejected, in the order they are checked.
REJECT_REASONS = ["malformed", "no_timestamp", "no_pickup", "outside_box"]

#: What comes before a bare number in JSON (whole texts and anything but a number), and the number.
BEFORE_NUMBER = r'''\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\-0-9]++)*+)'''
NUMBER = r"(-?[0-9][0-9.eE+\-]*+)"

#: Strict JSON, as producers must write it.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Text put after a value before it is parsed, to see where the value ends.
END_MARK = "end of value"

#: Fields of a clean event as published to its target topic.
CLEAN_EVENT_FIELDS = ["timestamp", "trip_distance", "pickup_longitude", "pickup_latitude",
                      "dropoff_longitude", "dropoff_latitude"]


def with_raw_fields(envelopes: DataFrame, keep: list[str], keys: list[str] = EVENT_KEYS) -> DataFrame:
    """Each key of the JSON object in ``value`` as text, plus ``_object``: whether it is one complete object.

    The value is checked as the first of two array elements.  Anything that follows the
    object then makes the array invalid or longer.
    """
    v = F.col("value")
    pair = F.from_json(F.concat(F.lit("["), v, F.lit(f',"{END_MARK}"]')), "array<string>", JSON_OPTIONS)
    is_object = F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == END_MARK)
                           & F.ltrim(v, F.lit(" \t\r\n")).startswith("{"), F.lit(False))
    checked = evaluate_once(envelopes, list(dict.fromkeys([*keep, "value"])), {"_object": is_object})
    quoted = F.regexp_replace(F.when(F.col("_object"), v), BEFORE_NUMBER + NUMBER, '$1"$2"')
    texts = F.from_json(quoted, ", ".join(f"`{k}` string" for k in keys), JSON_OPTIONS)
    return evaluate_once(checked, [*keep, "_object"], {"_texts": texts}).select(*keep, "_object", *[F.col("_texts")[k].alias(k) for k in keys])


def decoded_field(name: str, text: Column) -> Column:
    """Type one event field from its text."""
    if name in TIME_COLUMNS:
        return parse_trip_time(text)
    if name == "timestamp":
        return parse_event_time(text)
    if name in COUNT_COLUMNS:
        return parse_integral(text)
    if name in NUMBER_COLUMNS:
        return parse_double(text)
    if name in MONEY_COLUMNS:
        return parse_money(text)
    return text


def decode(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every message into ``malformed`` and the 19 typed event fields.

    ``keep`` lists envelope columns carried through (default topic, partition,
    offset, log_time when present).
    """
    keep = keep if keep is not None else [c for c in ("topic", "partition", "offset", "log_time")
                                          if c in envelopes.columns]
    texts = with_raw_fields(envelopes, keep)
    return texts.select(*keep, (~F.col("_object")).alias("malformed"),
                        *[decoded_field(k, F.col(k)).alias(k) for k in EVENT_KEYS])


def reject_reason(box: Box = SERVICE_AREA) -> Column:
    """First reason a decoded event is rejected, or null when it is accepted."""
    return (F.when(F.col("malformed"), F.lit("malformed"))
            .when(F.col("timestamp").isNull(), F.lit("no_timestamp"))
            .when(F.col("pickup_latitude").isNull() | F.col("pickup_longitude").isNull(), F.lit("no_pickup"))
            .when(~in_box("pickup_latitude", "pickup_longitude", box), F.lit("outside_box")))


def route(topic: Column | str, routes: dict[str, str] = DEFAULT_ROUTES) -> Column:
    """Target table of a source topic."""
    t = F.col(topic) if isinstance(topic, str) else topic
    pairs = [F.lit(x) for kv in routes.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), t)


def classify(decoded: DataFrame, box: Box = SERVICE_AREA,
             routes: dict[str, str] = DEFAULT_ROUTES) -> DataFrame:
    """Add ``reason`` (null when accepted) and ``target_topic`` to decoded events."""
    return decoded.withColumns({"reason": reject_reason(box), "target_topic": route("topic", routes)})


def clean_event_value(fields: list[str] = CLEAN_EVENT_FIELDS) -> Column:
    """JSON message of a clean event (nulls written as JSON null)."""
    cols = [format_event_time("timestamp").alias("timestamp") if f == "timestamp" else F.col(f)
            for f in fields]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def trip_event_value(time_text: Column) -> Column:
    """JSON message of a typed trip row plus the producer's clock text ``timestamp``."""
    cols = []
    for c in TRIP_COLUMNS:
        cols.append(format_trip_time(c).alias(c) if c in TIME_COLUMNS else F.col(c))
    cols.append(time_text.alias("timestamp"))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def event_lag_seconds() -> Column:
    """Seconds from the producer's clock to the log append time (negative when ahead)."""
    return seconds_between("timestamp", "log_time")
