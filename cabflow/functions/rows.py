"""Evaluate costly expressions once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def evaluate_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus ``columns``, computing each expression once per row.

    The expressions are packed into one struct in a projection (where repeated
    subexpressions are shared) and unpacked with ``inline``.  A later filter on
    these columns then stays above the unpacking instead of being pushed below
    it, where every reference would evaluate the expression again (a JSON parse
    or a regular-expression split per reference).
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return (df.select(*keep, packed.alias("_once"))
            .select(*keep, F.inline(F.array("_once"))))
