"""Search radius text, such as ``10 miles`` or ``500m``, to metres."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cabflow.functions.geo import MILE_M
from cabflow.functions.text import trimmed

#: A number, optional spaces, then a unit; case is ignored.
RADIUS_PATTERN = r"(?i)^([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*(m|km|mi|mile|miles)$"

#: Metres per unit of a search radius.
UNIT_METRES = {"m": 1.0, "km": 1000.0, "mi": MILE_M, "mile": MILE_M, "miles": MILE_M}

#: Radius of the sample search, 10 miles, used where a request gives none.
DEFAULT_RADIUS_M = 10 * MILE_M
#: Hits returned when a request gives no limit.
DEFAULT_HITS = 3


def radius_metres(text: Column | str) -> Column:
    """Radius text to metres; null, empty and unparseable texts give null."""
    t = trimmed(text)
    number = F.regexp_extract(t, RADIUS_PATTERN, 1)
    unit = F.lower(F.regexp_extract(t, RADIUS_PATTERN, 3))
    factor = F.coalesce(*[F.when(unit == u, F.lit(m)) for u, m in UNIT_METRES.items()])
    return F.when(t.rlike(RADIUS_PATTERN), number.try_cast("double") * factor)
