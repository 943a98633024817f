"""Allow and block rules for page addresses.

A rule is a host and the start of a path, written together (``example.com/en/``).
It covers the host, its subdomains, and every path that begins with its path.
Each address is expanded into the expressions a rule could have (every suffix of
the host, every start of the path as long as some rule's path).  Expressions meet
rules on the first 8 digits of their SHA-256 digests, a key that stays short
however long the rules are; the full digests are compared afterwards, and the
longest rule decides.  Each distinct address is judged once, so frequent ones
cost no more than rare ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.tables import read_table

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/")]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    host = ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules as rows (verdict, rule) from (verdict, host + path) pairs."""
    return spark.createDataFrame(rules, "verdict string, rule string")


def judge_addresses(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (existing columns of these names are replaced).

    ``rules`` has the columns ``verdict`` and ``rule`` (host, then a path that
    starts with ``/``).  The longest covering rule wins; of equally long ones
    the one with the longer host, and ``block`` before ``allow`` for a rule
    given twice.  An address that no rule covers, a null or a text without
    ``://`` gets a null rule and the default verdict.
    """
    rules = (rules.filter("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
             .withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, 8)))
    # Distinct lengths of rule paths: no more of them than the longest path has characters.
    lengths = [r.n for r in rules.select((F.length("rule") - F.instr("rule", "/") + 1).alias("n")).distinct().collect()]
    host, path = host_and_path("address")
    addresses = (pages.select(F.col(url).alias("address")).filter("address is not null").distinct()
                 .withColumns({"host": host, "path": path}).filter("host != ''"))
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, sorted(lengths))), lambda n: n <= F.length("path")),
                         lambda n: F.substring("path", F.lit(1), n))
    expressions = (addresses
                   .select("address", "path", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
                   .select("address", F.length("suffix").alias("host_length"),
                           F.explode(F.transform("starts", lambda s: F.concat("suffix", s))).alias("expression"))
                   .withColumn("full", F.sha2("expression", 256)).withColumn("short", F.substring("full", 1, 8)))
    found = (expressions.join(rules, "short").filter("full = digest")
             .groupBy("address").agg(F.max(F.struct(F.length("rule"), "host_length", "rule", "verdict")).alias("best")))
    best = found.select(F.col("address"), F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    host, path = host_and_path(url)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*kept, host.alias("host"), path.alias("path")).join(best, F.col(url) == F.col("address"), "left")
            .select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))


def page_address_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_addresses(pages, rule_table(spark, RULES)).select("page_id", "host", "path", "rule", "verdict")


PAGE_ADDRESS_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
    SELECT page_id, url, CASE WHEN position('://' IN url) > 0 THEN substr(url, position('://' IN url) + 3) ELSE '' END AS rest
    FROM pages),
split AS (
    SELECT page_id, translate(regexp_extract(coalesce(rest, ''), '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(rest, ''), '^[^/?#]*([^?#]*)', 1) AS path, row_number() OVER () AS row
    FROM parts),
matched AS (
    SELECT s.row, arg_max(r.host || r.path, length(r.host || r.path)) AS rule, arg_max(r.verdict, length(r.host || r.path)) AS verdict
    FROM split s JOIN rules r ON (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path)
    GROUP BY s.row)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM split LEFT JOIN matched USING (row)
"""
