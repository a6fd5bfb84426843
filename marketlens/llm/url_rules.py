"""URL filtering by pattern rules that are looked up by their rarest literal word.

A URL is cut into words; each fetches the rules that are filed under it, and
only those rules' regular expressions run on the URL.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sites that are let in or kept out as a whole.
SITE_RULES = ("block net/", "allow example.net/en/", "block example.com/de/", "allow org/fr/")
#: Words in host names that mark advertising farms, gambling and adult sites, and illegal copies.
WORD_RULES = tuple(
    f"block *{word}*"
    for word in """
    betting casino escorts farm gambling jackpot keygen lottery nulled pills poker porn sexcam spam viagra warez xxx
    """.split()
)
#: Rule tables of up to so many rows are sent to every executor; larger ones are joined by shuffling.
BROADCAST_RULES = 100_000


def parse_rules(lines: DataFrame) -> DataFrame:
    """Rows (rule, verdict, pattern, words, rank) from lines of text in the column ``value``, as in a rule file.

    A line holds a verdict and a rule.  ``example.net/en/`` stands for a host
    with all its subdomains and a path prefix, ``example.net`` for all its
    paths; longer ones win.  Hosts are in lower case.  ``*casino*`` stands for hosts with that word among
    the hyphenated parts of their names; any site rule overrides it.  Lines that
    are empty or begin with ``#`` count for nothing, and repeated rules once: the
    last verdict by name holds.  ``words`` are those that every URL which the rule
    fits must hold.
    """
    fields = F.split(F.trim("value"), r"\s+", 2)
    rules = lines.where("trim(value) != '' AND trim(value) NOT LIKE '#%'").select(fields[0].alias("verdict"), fields[1].alias("rule"))
    rules = rules.where("rule IS NOT NULL").groupBy("rule").agg(F.max("verdict").alias("verdict"))

    def quoted(text: Column) -> Column:
        return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))

    by_word = F.col("rule").rlike(r"^\*.*\*$")
    word = F.btrim("rule", F.lit("*"))
    host = F.substring_index("rule", "/", 1)
    path = F.substr("rule", F.length(host) + 1)
    # The last part of a path prefix may go on in the URL, so it is no whole word.
    whole = F.concat(F.regexp_extract_all(host, F.lit("[A-Za-z0-9]+"), F.lit(0)), F.regexp_extract_all(path, F.lit("[A-Za-z0-9]+(?=[^A-Za-z0-9])"), F.lit(0)))
    words = F.when(by_word, F.regexp_extract_all(word, F.lit("[A-Za-z0-9]+"), F.lit(0))).otherwise(whole)
    site = F.concat(F.lit(r"^([^/]*\.)?"), quoted(F.col("rule")), F.when(path == "", "(?=/|$)").otherwise(""))
    return rules.select(
        "rule",
        "verdict",
        F.when(by_word, F.concat(F.lit(r"^[^/]*\b"), quoted(word), F.lit(r"\b"))).otherwise(site).alias("pattern"),
        # Every URL holds the empty word, under which rules without words are filed.
        F.when(F.size(words) > 0, F.array_distinct(words)).otherwise(F.array(F.lit(""))).alias("words"),
        F.when(by_word, 0).otherwise(F.length("rule") + 1000).alias("rank"),
    )


def rule_table(spark: SparkSession, rules: Sequence[str] = (*SITE_RULES, *WORD_RULES)) -> DataFrame:
    """The table of a few rules given as text."""
    return parse_rules(spark.createDataFrame([(rule,) for rule in rules], "value string"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both are empty for null and where there is no ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring_index(F.substr(url, F.instr(url, "://") + 3), "#", 1))
    plain = F.coalesce(F.substring_index(after, "?", 1), F.lit(""))
    host = F.substring_index(plain, "/", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.substr(plain, F.length(host) + 1)


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, otherwise: str = "allow") -> DataFrame:
    """Rows (page_id, host, path, rule, verdict): the rule that decides on each page's URL, if any, and its verdict.

    ``rules`` come from :func:`parse_rules` and may be any number.  Among those
    that fit, the highest rank wins, then the name.  Pages that no rule fits get
    a null rule and ``otherwise``; so do null URLs and those without ``://``.
    Every row of ``pages`` gives one row, repeated ones too.
    """
    rules = (rule_table(pages.sparkSession) if rules is None else rules).checkpoint()
    few = rules.count() <= BROADCAST_RULES

    def small(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id"), host.alias("host"), path.alias("path"))
    # Words of the path keep their case, as paths do.
    held = urls.withColumn("word", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.concat("host", "path"), "[^A-Za-z0-9]+")))))

    filed = rules.select("rule", F.explode("words").alias("word"))
    counts = held.select("word").join(small(filed.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("held"))
    rarest = filed.join(counts, "word", "left").groupBy("rule").agg(F.min(F.struct(F.coalesce("held", F.lit(0)).alias("held"), "word")).alias("rarest"))
    index = rules.drop("words").join(rarest, "rule").select(F.col("rarest.word").alias("word"), "rule", "verdict", "pattern", "rank")

    met = held.join(small(index), "word", "left")
    fits = F.when(F.expr("concat(host, path) rlike pattern"), F.struct("rank", "rule", "verdict"))
    best = met.groupBy("row", "page_id", "host", "path").agg(F.max(fits).alias("best"))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
