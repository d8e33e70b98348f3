"""URL filtering with many pattern rules, each tried only on URLs that can match it.

A rule names literal words that every matching URL holds as whole tokens.  Each
rule is indexed by the one of its words that is rarest among the given URLs;
the tokens of a URL fetch the rules filed under them, and only those run their
regular expression.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm.columns import read_table

#: Scheme end, host and path of a URL.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: What separates the tokens of hosts, paths and rules.
NOT_TOKEN = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class UrlRule:
    """One rule: ``pattern`` is searched in host and path; ``literal`` holds whole tokens it needs."""

    name: str
    verdict: str
    pattern: str
    literal: str
    #: Among matching rules the highest priority wins, then the longest name, then the last by name.
    priority: int = 0


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host with all its subdomains and every path that starts with ``path``."""
    whole_tokens = re.match(r"(.*[^\w]|_)?", path, re.S)[0]
    return UrlRule(host + path, verdict, rf"^(?:[^/]*\.)?\Q{host}{path}\E", f"{host}/{whole_tokens}", priority=1)


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for URLs that hold ``word`` as a whole token of host or path, in any case."""
    return UrlRule(word, verdict, rf"(?iu)(?<![\p{{L}}\p{{N}}])\Q{word}\E(?![\p{{L}}\p{{N}}])", word)


#: Site decisions of the page crawl.
SITE_RULES = [
    site_rule("block", "net", "/"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
]
#: Words of adult, gambling and spam sites.
BLOCKED_WORDS = ["adult", "bet", "betting", "casino", "escort", "jackpot", "poker", "porn", "sex", "slots", "viagra", "xxx"]
DEFAULT_RULES = SITE_RULES + [word_rule("block", word) for word in BLOCKED_WORDS]


def url_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with ``host`` (A-Z in lower case) and ``path``; both empty without ``://`` or for null."""
    part = lambda k: F.coalesce(F.regexp_extract(url, URL_PARTS, k), F.lit(""))
    return df.withColumns({"host": F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), "path": part(2)})


def tokens_of(text: F.Column) -> F.Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), NOT_TOKEN)), "")


def judge_urls(df: DataFrame, rules: list[UrlRule] = DEFAULT_RULES, url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``matched`` (rule name or null) and ``verdict``.

    URLs that no rule matches, null and malformed ones included, are allowed
    with a null ``matched``.  Repeated URLs are judged once and alike.  Columns
    of ``df`` with those names are replaced.
    """
    spark = df.sparkSession
    for rule in rules:
        if not re.search(r"[^\W_]", rule.literal):
            raise ValueError(f"rule {rule.name!r} has no literal token to index it by")
    ranked = sorted(rules, key=lambda r: (r.priority, len(r.name), r.name))
    table = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("rank"), *[F.lit(getattr(r, c)).alias(c) for c in ("name", "verdict", "pattern", "literal")])
        for k, r in enumerate(ranked)])))
    words = table.select("rank", "pattern", F.explode(tokens_of(F.col("literal"))).alias("token"))

    parts = url_parts(df, url)
    target = F.concat("host", "path")
    targets = parts.select(target.alias("target")).distinct()
    url_tokens = targets.select("target", F.explode(tokens_of(F.col("target"))).alias("token"))
    # How many URLs hold each word of a rule: one small row per word.
    common = url_tokens.join(words.select("token").distinct(), "token", "left_semi").groupBy("token").agg(
        F.count("*").alias("urls"))
    index = words.join(common, "token", "left").groupBy("rank", "pattern").agg(
        F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token"))["token"].alias("token"))

    winner = (url_tokens.join(index, "token").where(F.expr("target rlike pattern"))
              .groupBy("target").agg(F.max("rank").alias("rank")))
    verdicts = winner.join(table.select("rank", F.col("name").alias("matched"), "verdict"), "rank").drop("rank")
    kept = [c for c in parts.columns if c not in ("matched", "verdict")]
    return (parts.select(F.struct(*[f"`{c}`" for c in kept]).alias("kept"), target.alias("target")).join(verdicts, "target", "left")
            .select(*[f"kept.`{c}`" for c in kept], "matched", F.coalesce("verdict", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every crawled page; ``rule`` names a site decision, ``matched`` any rule."""
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
    sites = [r.name for r in SITE_RULES]
    return judged.select("page_id", "host", "path", F.when(F.col("matched").isin(sites), F.col("matched")).alias("rule"),
                         "verdict", "matched")
