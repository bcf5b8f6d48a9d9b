"""URL filtering against nested host and path rules by one sorted sweep.

A rule's host is written in reverse (``org.example``), so that with its path it is
a prefix, and every address below the rule lies in one interval of sorted keys.
Addresses and rules are sorted together.  The rules open at a point of that order
are the enclosing prefixes of the last rule passed, and the longest that still
fits the address decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cabflow.sources.tables import read_table

#: Host and path rules with their verdicts.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Independent sweeps that share the addresses evenly; each of them sees every rule.
LANES = 512

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def sort_key(host: Column, path: Column) -> Column:
    """Reversed host labels, a separator below every other character, and the path."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("\0"), path)


def _open_rules(rules: DataFrame) -> DataFrame:
    """Each rule's key with the stack of rules that enclose it, itself included."""
    own = rules.select(sort_key(F.col("host"), F.col("path")).alias("key"), F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.concat("host", "path").alias("rule"),
        "verdict", sort_key(F.col("host"), F.col("path")).alias("key")).alias("entry"))
    own = own.groupBy("key").agg(F.min("entry").alias("entry"))
    prefixes = own.select(F.col("key").alias("of"), F.explode(F.transform(
        F.sequence(F.instr("key", "\0"), F.length("key")),
        lambda n: F.substring("key", F.lit(1), n))).alias("key"))
    return (prefixes.join(own, "key").groupBy(F.col("of").alias("key"))
            .agg(F.collect_list("entry").alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", lanes: int = LANES) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (url); input columns of these names are replaced.

    ``rules`` has host, path and verdict ("allow" or "block").  A rule covers its host
    and all subdomains where the path starts with the rule's.  The longest rule wins,
    and of equally long ones that of the longer host; of repeated rules with different
    verdicts "allow" wins.  Null urls and urls without ``://`` have an empty host and
    path.  Where no rule fits, rule is null and the verdict is ``default``.
    """
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    depth = rules.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1))).first()[0]
    addresses = pages.select("host", "path").distinct()
    # An address can fall under rules of its host and of each parent domain.
    domains = addresses.select("host", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(depth))),
        lambda n: F.array_join(F.slice(F.reverse(F.split("host", r"\.")), F.lit(1), n), "."))).alias("domain"))
    lane = F.pmod(F.xxhash64("host", "path"), F.lit(lanes))
    points = domains.select(lane.alias("lane"), F.concat("domain", F.lit("\0"), "path").alias("key"),
                            F.lit(1).alias("kind"), "host", "path", F.lit(None).alias("stack"))
    openings = _open_rules(rules).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"), "key",
        F.lit(0).alias("kind"), F.lit(None).alias("host"), F.lit(None).alias("path"), "stack")
    sweep = Window.partitionBy("lane").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    fitting = F.filter(F.last("stack", ignorenulls=True).over(sweep),
                       lambda entry: F.startswith(F.col("key"), entry["key"]))
    judged = (openings.unionByName(points)
              .select("kind", "host", "path", F.array_max(fitting).alias("best"))
              .where("kind = 1 and best is not null")
              .groupBy("host", "path").agg(F.max(F.struct(
                  F.col("best.length").alias("length"), F.instr("best.rule", "/").alias("host_length"),
                  F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))).alias("best")))
    kept = [c for c in pages.columns if c not in ("rule", "verdict")]
    return pages.select(*kept).join(judged, ["host", "path"], "left").select(
        *kept, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the standard rules on every page's address."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
