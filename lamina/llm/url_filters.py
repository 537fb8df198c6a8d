"""Allow and block URLs by rules on hosts and paths.

A rule names a host and the start of a path; it fits the host, its subdomains and every path
that starts so. Each URL is expanded into host-suffix and path-prefix expressions, but only in
the shapes (labels of the host, length of the path) that some rule has. Expressions meet the
rules on four bytes of their SHA-256 digest; the full digests then confirm the match, and the
longest rule decides. Everything is a DataFrame expression.

The matches of a page are reduced in the task that found them, so only one row per page is
shuffled, however common its host. The rules are broadcast if Spark finds them small, else joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Rules as verdict, host and path, in the order of their precedence if equally long.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Hexadecimal digits of a digest on which URLs and rules are joined.
SHORT = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str = "url") -> Column:
    """The host in lower case (A to Z only), with a port if there is one; empty without ``://``."""
    host = F.regexp_extract(F.col(url), _AFTER_SCHEME, 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: str = "url") -> Column:
    """The path as written, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(F.col(url), _AFTER_SCHEME, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: tuple = RULES) -> DataFrame:
    """Rules given as (verdict, host, path) as a DataFrame."""
    rows = F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path"))
                     for v, h, p in rules])
    return spark.range(1).select(F.inline(rows))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` has verdict ('allow' or 'block'), host (lower case) and path ('' or from '/'). The longest
    fitting rule decides, by characters of host and path together; then the one with the longer host, then
    a block. URLs that no rule fits have a null ``rule`` and the verdict ``default``: a URL on no list is
    fine. Null URLs and those without ``://`` have an empty host and path. Repeated rows stay repeated.
    Rules with a null part, an empty host or another start of the path fit nothing and are left out.
    """
    known = (rules.where("verdict IS NOT NULL AND host <> '' AND (path = '' OR path LIKE '/%')")
             .select(F.col("verdict").alias("r_verdict"), F.col("host").alias("r_host"), F.concat("host", "path").alias("r_rule"),
                     F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("reach")))
    # One entry per number of labels and length of path: bounded by the longest rule, not by their number.
    shapes = [(r.labels, r.reach) for r in known.select("labels", "reach").distinct().collect()]
    digests = known.withColumn("r_digest", F.sha2("r_rule", 256)).select(
        "r_verdict", "r_host", "r_rule", "r_digest", F.substring("r_digest", 1, SHORT).alias("short"))

    parts = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    labels = F.size(F.split("host", r"\."))
    expressions = [F.when((labels >= n) & (F.length("path") >= reach),
                          F.sha2(F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, reach)), 256))
                   for n, reach in sorted(shapes)]
    # The first entry is null: it meets no rule and stands for the row itself.
    expanded = parts.select("*", F.posexplode(F.concat(F.array(F.lit(None).cast("string")),
                                                       F.array_compact(F.array(*expressions)))).alias("place", "digest"))
    met = expanded.withColumn("short", F.substring("digest", 1, SHORT)).join(digests, "short", "left")
    confirmed = F.when(F.col("digest") == F.col("r_digest"), F.struct(
        F.length("r_rule").alias("length"), F.length("r_host").alias("host_length"),
        (F.col("r_verdict") == "block").alias("blocks"), F.col("r_rule").alias("rule"), F.col("r_verdict").alias("verdict")))
    judged = met.groupBy("page_id", "host", "path").agg(
        F.count_if(F.col("place") == 0).alias("copies"), F.max(confirmed).alias("best"))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                         F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL under the standard rules."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"), rule_table(spark))


#: The same verdicts for DuckDB.
JUDGED_PAGES_SQL = """
WITH r(verdict, host, path) AS (VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
                                       ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
rest AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS u FROM pages),
p AS (SELECT page_id, translate(regexp_extract(u, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
             regexp_extract(u, '^[^/?#]*([^?#]*)', 1) AS path FROM rest)
SELECT page_id, p.host, p.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM p LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM r
    WHERE ('.' || p.host) LIKE ('%.' || r.host) AND starts_with(p.path, r.path)
    ORDER BY length(r.host || r.path) DESC LIMIT 1) best ON true
"""
