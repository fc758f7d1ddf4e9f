"""URL filter: pattern rules found through an index on their rarest literal word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.stored import stored


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a regular expression on host and path, joined and in order. ``words`` lists runs of letters
    and digits that every match contains as whole words. ``site`` is set for rules on a host and its subdomains,
    such as ``org/`` or ``example.org/es/``; they go before general patterns."""

    pattern: str
    words: tuple[str, ...]
    verdict: str
    site: str | None = None


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with its subdomains and all paths that start with the given one.

    The last word of a path may go on in a URL (``/en/1`` also means ``/en/12``), so it isn't indexed.
    """
    words = [w for w in site.lower().replace(".", "/").split("/")]
    quoted = "".join(c if c.isalnum() else "\\" + c for c in site)
    return Rule(rf"^([^/]*\.)?{quoted}", tuple(w for w in words[:-1] if w.isalnum()), verdict, site)


SITE_RULES = (site_rule("allow", "org/"), site_rule("block", "example.org/es/"), site_rule("block", "example.org/en/1"),
              site_rule("allow", "com/fr/"), site_rule("block", "com/de/"))

#: Words of host names that mark gambling, pharmacy, adult, tracking and link-farm sites.
UNWANTED = ("casino", "bets", "betting", "poker", "pills", "viagra", "adult", "porn", "xxx", "spam", "ads", "adserver")
GENERAL_RULES = tuple(Rule(rf"^([^/]*[^a-z0-9/])?{w}([^a-z0-9]|$)", (w,), "block") for w in UNWANTED)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to a slash, question mark, number sign or the end, with A-Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), letters, letters.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, number sign or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    rows = [F.struct(F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, r.words)).alias("words"),
                     F.lit(r.verdict).alias("verdict"), F.lit(r.site).cast("string").alias("site")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES + GENERAL_RULES, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``, from its column url.

    Of the site rules that fit, the longest decides and is named in ``rule``. Where none fits, any general
    rule blocks or allows (block wins), and ``rule`` is null; else the verdict is ``default``.

    Each rule is filed under the one of its words that the fewest URLs contain. The words of a URL fetch the
    rules filed under them, and only those run their regular expression.

    - A null url, or one without ``://``, has an empty host and path, fits no rule and gets ``default``.
    - Equal URLs are judged once. The four added names replace columns of ``pages`` that have them.
    """
    pages = (pages.drop("rule", "verdict").withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))))
    places = stored(pages.select("host", "path").distinct(), "places")
    # Letters of all scripts would need a rule list of their own; the words here are ASCII.
    words = places.select("host", "path", F.explode(F.array_distinct(
        F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))).alias("word")).where("word <> ''")
    table = _rule_table(pages.sparkSession, rules)
    frequency = words.join(table.select(F.explode("words").alias("word")).distinct(), "word").groupBy("word").count()
    index = (table.select("*", F.explode("words").alias("word")).join(frequency, "word", "left")
             .groupBy("pattern", "verdict", "site")
             .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")))
    index = stored(index, "rules")
    fits = (words.join(index, "word").where(F.rlike(F.concat("host", "path"), F.col("pattern")))
            .groupBy("host", "path").agg(
                F.max(F.when(F.col("site").isNotNull(), F.struct(F.length("site").alias("n"), "site", "verdict"))).alias("by_site"),
                F.max(F.when(F.col("site").isNull(), F.col("verdict"))).alias("by_pattern")))
    return (pages.join(fits, ["host", "path"], "left")
            .withColumn("rule", F.col("by_site.site"))
            .withColumn("verdict", F.coalesce("by_site.verdict", "by_pattern", F.lit(default)))
            .drop("by_site", "by_pattern"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every URL of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
