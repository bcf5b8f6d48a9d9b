"""Lenient scan of raw CSV lines: type good lines, quarantine bad ones with a reason.

Works on a table of (file_name, line_no, line), the way raw files land in a
data lake, so every rejected line keeps its file and line number.  Each
file's first line is its header; blank lines give nothing.  Splitting,
unquoting and typing are Column expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cabflow.functions.rows import evaluate_once
from cabflow.operators.trips import typed_field
from cabflow.schemas import TEXT_COLUMNS, TRIP_COLUMNS

#: Most fields that a line is split into.
MAX_FIELDS = 1_000_000

#: Quarantine reasons, in the order they are checked.
QUARANTINE_REASONS = ["header", "field_count", "unparseable"]


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without a trailing carriage return, and without a byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\\x{FEFF}", "")).otherwise(no_cr)


def split_fields(text: Column, columns: list[str]) -> Column:
    """Struct of a CSV line's fields as text; ``_other_count`` is null if there is one for each column.

    A double-quoted field may hold commas, and doubled quotes inside it become one.  A
    quote within an unquoted field is ordinary text.  Lines of more than MAX_FIELDS
    fields are not split, since the parser fails on them.
    """
    schema = ", ".join(f"`{c}` string" for c in [*columns, "_other_count"])
    fields = F.from_csv(text, schema, {"escape": '"', "maxColumns": str(MAX_FIELDS),
                                       "columnNameOfCorruptRecord": "_other_count"})
    unquoted = F.regexp_replace(F.replace(text, F.lit('""'), F.lit("")), r'(^|,)"[^"]*+("|\z)', "$1")
    commas = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))
    unsplit = F.struct(*[F.lit(None).cast("string").alias(c) for c in columns], F.lit("").alias("_other_count"))
    return F.when((F.octet_length(text) < MAX_FIELDS) | (commas < MAX_FIELDS), fields).otherwise(unsplit)


def classify_lines(lines: DataFrame, columns: list[str] = TRIP_COLUMNS) -> DataFrame:
    """One row per non-blank line after each file's header.

    Output: file_name, line_no, status ('ok' or 'quarantined'), reason (null when
    ok: 'header', 'field_count' or 'unparseable'), line (raw, without its carriage
    return) and the typed columns (all null when quarantined).
    """
    text = clean_line(F.col("line"), F.col("line_no"))
    lines = lines.select("file_name", "line_no", text.alias("line"))
    # One row per file; adaptive execution decides whether to broadcast it.
    headers = (lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("_header"))
               .dropDuplicates(["file_name"]))
    lines = (lines.where((F.col("line_no") != 1) & ~F.col("line").rlike(r"^\s*$")).join(headers, "file_name", "left")
             .withColumn("_is_header", F.col("line").eqNullSafe(F.col("_header"))))
    staged = evaluate_once(lines, ["file_name", "line_no", "line", "_is_header"], {"_f": split_fields(F.col("line"), columns)})
    typed = {c: typed_field(c, F.col("_f")[c]) for c in columns}
    bad_value = F.lit(False)
    for c in columns:
        if c not in TEXT_COLUMNS:
            given = F.coalesce(F.regexp_replace(F.col("_f")[c], r"^\s+|\s+$", "") != "", F.lit(False))
            bad_value = bad_value | (given & typed[c].isNull())
    reason = (F.when(F.col("_is_header"), F.lit("header"))
              .when(F.col("_f._other_count").isNotNull(), F.lit("field_count"))
              .when(bad_value, F.lit("unparseable")))
    classified = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return classified.select(
        "file_name", "line_no",
        F.when(ok, F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        "reason", F.when(~ok, F.col("line")).alias("line"),
        *[F.when(ok, typed[c]).alias(c) for c in columns])
