"""Personal data in texts: known formats first, then identifiers that stand where those stand.

E-mail and IP addresses, card and phone numbers are found by their format.
They and long random-looking keys are the seeds of a search for identifiers of
other formats: the words before a seed are a pattern, and patterns that almost
only introduce known identifiers name the other values they introduce.  Those
count as known from then on and lead to further patterns, until none is new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Format:
    """A kind of personal data: its regular expression, a sign without which a text has none, and a check of each match."""

    kind: str
    pattern: str
    sign: str
    valid: str


# Quantifiers are possessive, and a match begins where the one before ended or
# where no earlier character could have begun it: the same matches as without,
# in time linear in the text.
_LOCAL = "[A-Za-z0-9._%+-]"
_PART = r"\.[0-9]++"
_TO_255 = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FORMATS = (
    Format("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true"),
    Format("ip", rf"(?:\G|(?<![0-9]))[0-9]++{_PART}{_PART}{_PART}", "[0-9][.][0-9]", rf"value rlike '^{_TO_255}([.]{_TO_255}){{3}}$'"),
    Format("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9][ -]?[0-9]", "length(regexp_replace(value, '[^0-9]', '')) between 13 and 19 and luhn_check(regexp_replace(value, '[^0-9]', ''))"),
    Format("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[+][0-9]", "length(regexp_replace(value, '[^0-9]', '')) between 9 and 15"),
)
#: Words that hold a digit and are long enough to identify someone.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
#: What access keys and tokens look like: long hexadecimal numbers, and long mixtures of letters and digits.
KEY = "^(?:(?=.*[a-f])[0-9a-f]{32,}|(?=.*[A-F])[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]{20,}|(?=.*[A-Z])[A-Z0-9]{20,})$"
#: Letters of all scripts, with the marks that belong to them.
LETTER = r"\p{L}\p{M}"
WORD = f"[{LETTER}]+"
#: Characters before an identifier that are searched for its pattern.
CONTEXT_CHARS = 60
#: What a pattern must reach: distinct known values, and their share among the values that it introduces.
LEAST_KNOWN = 5
LEAST_SCORE = 0.8

SPANS = "array<struct<begin:int,end:int,value:string,before:string>>"


def matches_of(text: Column, pattern: str, sign: str) -> Column:
    """All matches from left to right as (begin, end, value, before): code points from 0, end exclusive, and the text just before."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(found: Column, pair: Column) -> Column:
        begin = found["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("begin"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(sign), F.aggregate(pairs, start, add, lambda found: found["spans"])).otherwise(F.array().cast(SPANS))


def find_formats(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, email, ip, card, phone, other): valid spans by format, and identifier-like words outside them."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    raw = texts.select("doc_id", *(matches_of(F.col("text"), f.pattern, f.sign).alias(f.kind) for f in FORMATS), matches_of(F.col("text"), IDENTIFIER, "[0-9]").alias("other"))
    valid = raw.select("doc_id", *(F.expr(f"filter({f.kind}, span -> {f.valid.replace('value', 'span.value')})").alias(f.kind) for f in FORMATS), "other")
    known = F.concat(*(f.kind for f in FORMATS))
    outside = F.filter("other", lambda word: ~F.exists(known, lambda span: (span["begin"] < word["end"]) & (word["begin"] < span["end"])))
    return valid.withColumn("other", outside)


def _patterns(before: Column) -> Column:
    """What can announce a value: the last two words before it, and the last word with the signs that assign the value to it.

    Digits and signs between the two words are left out.  A single word counts
    only before ``=``, ``:`` or ``#``, as in ``token = "``; blanks do not matter.
    Words are of any script.
    """
    lower = F.lower(before)
    words = F.trim(F.regexp_replace(F.regexp_extract(lower, rf"({WORD})[^{LETTER}]+({WORD})[^{LETTER}]*$", 0), f"[^{LETTER}]+", " "))
    assigned = F.regexp_replace(F.regexp_extract(lower, rf"{WORD}[^{LETTER}=:#：＝]*[=:#：＝][^{LETTER}]*$", 0), r"[\s\u3000]+", "")
    return F.filter(F.array(words, assigned), lambda pattern: pattern != "")


def confident_patterns(found: DataFrame) -> DataFrame:
    """Rows (pattern, kind, score) of patterns that introduce known identifiers almost only.

    A pattern's score is the mean worth of the distinct values it introduces: 1
    for seeds, 0 for unknown values, and for those that other patterns have
    named the best score among these.  Every round scores all patterns anew.
    """
    seeds = [found.select(F.explode(f.kind).alias("span"), F.lit(f.kind).alias("kind")) for f in FORMATS]
    others = found.select(F.explode("other").alias("span")).withColumn("kind", F.when(F.col("span.value").rlike(KEY), "key"))
    mentions = seeds[0].union(seeds[1]).union(seeds[2]).union(seeds[3]).union(others)
    links = mentions.select(F.explode(_patterns(F.col("span.before"))).alias("pattern"), F.sha2("span.value", 256).alias("value"), "kind")
    links = links.groupBy("pattern", "value").agg(F.max("kind").alias("kind")).checkpoint()
    # Patterns with fewer values can never be chosen.
    enough = links.groupBy("pattern").agg(F.count("*").alias("held")).where(F.col("held") >= LEAST_KNOWN).select("pattern")
    graph = links.join(enough, "pattern").withColumn("worth", F.when(F.col("kind").isNotNull(), 1.0)).checkpoint()
    chosen = graph.select("pattern", "kind", F.col("worth").alias("score")).where("false")
    while True:
        score = F.round(F.coalesce(F.sum("worth"), F.lit(0.0)) / F.count("*"), 9)
        scored = graph.groupBy("pattern").agg(F.mode("kind", True).alias("kind"), F.count("kind").alias("known"), score.alias("score"))
        passed = scored.where((F.col("known") >= LEAST_KNOWN) & (F.col("score") >= LEAST_SCORE)).select("pattern", "kind", "score")
        new = passed.join(chosen.select("pattern"), "pattern", "left_anti").checkpoint()
        if new.isEmpty():
            return chosen
        chosen = chosen.union(new).checkpoint()
        named = graph.where("worth IS NULL").select("pattern", "value").join(new, "pattern").groupBy("value").agg(F.max(F.struct("score", "kind")).alias("named"))
        known = graph.join(named, "value", "left")
        graph = known.select("pattern", "value", F.coalesce("kind", "named.kind").alias("kind"), F.coalesce("worth", "named.score").alias("worth")).checkpoint()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, base, added): the spans found by format and those found by context.

    Spans are (kind, begin, end) in code points, end exclusive, in the order
    of ``FORMATS`` and then of the text.  Null and empty texts have none.
    Rows that share a doc_id also share what their contexts add.
    """
    found = find_formats(docs).checkpoint()
    words = found.select("doc_id", F.explode("other").alias("span")).withColumn("pattern", F.explode(_patterns(F.col("span.before"))))
    # A key is one by its looks; of other values the best pattern that announces them tells the kind.
    kind = F.when(F.col("span.value").rlike(KEY), "key").otherwise(F.col("kind"))
    named = words.join(confident_patterns(found), "pattern").withColumn("kind", kind).groupBy("doc_id", "span.begin", "span.end").agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))
    added = named.groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_set(F.struct("kind", "begin", "end")).alias("added"))

    def spans(kind: str) -> Column:
        return F.transform(kind, lambda span: F.struct(F.lit(kind).alias("kind"), span["begin"].alias("begin"), span["end"].alias("end")))

    base = found.select("doc_id", F.concat(*(spans(f.kind) for f in FORMATS)).alias("base"))
    empty = F.array().cast("array<struct<kind:string,begin:int,end:int>>")
    return base.join(added, F.col("doc_id") == F.col("in_doc"), "left").select("doc_id", "base", F.coalesce("added", empty).alias("added"))
