"""Influencer (KOL) campaign reports over the current notes table.

Dashboard reports run on *prepared* notes: NULL numbers become 0, a missing
campaign becomes 未归类项目 and ``cost = blogger_quote + service_fee``.  The
blogger and campaign listings of the stored notes (``kol_bloggers``,
``kol_campaigns``) keep NULLs and use their own spend rules.  CPE is cost per
interaction; CPM is cost per 1,000 impressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import parse_double, ratio
from marketlens.operators.common import top_k

# Campaign label for notes without one.
UNASSIGNED_CAMPAIGN = "未归类项目"

NOTE_COUNTS = (
    "blogger_fans",
    "impressions",
    "reads",
    "read_uv",
    "interactions",
    "likes",
    "collects",
    "comments",
    "shares",
    "follows",
    "organic_impressions",
    "paid_impressions",
    "boosted_impressions",
)


def prepare_notes(notes: DataFrame) -> DataFrame:
    """Zero-filled notes with a campaign label and ``cost``."""
    zero_money = F.lit(0).cast("decimal(12,2)")
    return notes.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in NOTE_COUNTS}
        | {
            "blogger_quote": F.coalesce("blogger_quote", zero_money),
            "service_fee": F.coalesce("service_fee", zero_money),
            "cost_per_read": F.coalesce("cost_per_read", F.lit(0.0)),
            "cost_per_interaction": F.coalesce("cost_per_interaction", F.lit(0.0)),
            "campaign": F.coalesce("cooperation_name", F.lit(UNASSIGNED_CAMPAIGN)),
        }
    ).withColumn("cost", (F.col("blogger_quote") + F.col("service_fee")).cast("decimal(22,2)"))


def kol_note_tags(prepared: DataFrame) -> DataFrame:
    """Tags per note in a fixed order, or ``regular`` when none applies."""
    inter, imp, cpe = F.col("interactions"), F.col("impressions"), F.col("cost_per_interaction")
    tags = F.array_compact(
        F.array(
            F.when(inter >= 300, F.lit("high_engagement")),
            F.when(imp >= 10000, F.lit("high_reach")),
            F.when((cpe > 0) & (cpe <= 5) & (inter >= 10), F.lit("cost_effective")),
            F.when((cpe > 30) & (inter < 10), F.lit("needs_work")),
        )
    )
    joined = F.when(F.size(tags) > 0, F.array_join(tags, ",")).otherwise(F.lit("regular"))
    return prepared.select("account_id", "note_id", joined.alias("tags"))


def _cost_sum():
    return F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(22,2)").alias("cost")


def kol_kpis(prepared: DataFrame) -> DataFrame:
    """Notes, cost, impressions, interactions; CPE and CPM as ratios of sums."""
    sums = prepared.agg(
        F.count(F.lit(1)).alias("notes"),
        _cost_sum(),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("interactions"), F.lit(0)).cast("bigint").alias("interactions"),
    )
    return sums.select(
        "*",
        ratio("cost", "interactions", 0.0).alias("cpe"),
        (ratio("cost", "impressions", 0.0) * 1000.0).alias("cpm"),
    )


def kol_top_notes(prepared: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` notes by interactions and by lowest exported CPE (interactions >= 5)."""
    cols = ["account_id", "note_id", "note_title", "interactions", "cost_per_interaction"]
    ties = [F.col("account_id").asc(), F.col("note_id").asc()]
    by_inter = top_k(prepared.select(*cols), [F.col("interactions").desc(), *ties], k)
    by_cpe = top_k(
        prepared.filter(F.col("interactions") >= 5).select(*cols), [F.col("cost_per_interaction").asc(), *ties], k
    )
    return by_inter.select(F.lit("by_interactions").alias("ranking"), F.col("rank").cast("int"), *cols).unionByName(
        by_cpe.select(F.lit("by_cpe").alias("ranking"), F.col("rank").cast("int"), *cols)
    )


def kol_by_note_type(prepared: DataFrame) -> DataFrame:
    """Per non-null note type: notes, cost and interactions."""
    return (
        prepared.filter(F.col("note_type").isNotNull())
        .groupBy("note_type")
        .agg(F.count(F.lit(1)).alias("notes"), _cost_sum(), F.sum("interactions").cast("bigint").alias("interactions"))
    )


def kol_bloggers(notes: DataFrame, account_id: int | None = None) -> DataFrame:
    """Per blogger (NULL is a group) from stored notes: quoted spend without fees."""
    scoped = notes if account_id is None else notes.filter(F.col("account_id") == account_id)
    return scoped.groupBy("blogger_nickname").agg(
        F.count(F.lit(1)).alias("notes"),
        F.coalesce(F.sum("blogger_quote"), F.lit(0)).cast("decimal(22,2)").alias("quote_sum"),
        F.coalesce(F.avg("cost_per_interaction"), F.lit(0.0)).alias("cpe_mean"),
        F.coalesce(F.sum("interactions"), F.lit(0)).cast("bigint").alias("interactions"),
    )


def kol_blogger_roi(prepared: DataFrame) -> DataFrame:
    """Per named blogger: notes, fans, cost, reach, interactions, cost per interaction."""
    grouped = (
        prepared.filter(F.col("blogger_nickname").isNotNull())
        .groupBy("blogger_nickname")
        .agg(
            F.count(F.lit(1)).alias("notes"),
            F.max("blogger_fans").alias("fans"),
            _cost_sum(),
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("interactions").cast("bigint").alias("interactions"),
        )
    )
    return grouped.withColumn("cost_per_interaction", ratio("cost", "interactions", 0.0))


def kol_campaigns(notes: DataFrame, account_id: int | None = None) -> DataFrame:
    """Per campaign (NULL is a group) from stored notes: full spend and mean exported CPE."""
    scoped = notes if account_id is None else notes.filter(F.col("account_id") == account_id)
    return scoped.groupBy("cooperation_name").agg(
        F.count(F.lit(1)).alias("notes"),
        F.coalesce(F.sum(F.col("blogger_quote") + F.col("service_fee")), F.lit(0)).cast("decimal(22,2)").alias("spend"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("interactions"), F.lit(0)).cast("bigint").alias("interactions"),
        F.coalesce(F.avg("cost_per_interaction"), F.lit(0.0)).alias("cpe_mean"),
    )


def kol_campaign_roi(prepared: DataFrame) -> DataFrame:
    """Per campaign label: notes, cost, impressions, interactions, cost per interaction."""
    grouped = prepared.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("notes"),
        _cost_sum(),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("interactions").cast("bigint").alias("interactions"),
    )
    return grouped.withColumn("cost_per_interaction", ratio("cost", "interactions", 0.0))


def parse_pct(c) -> F.Column:
    """A share as a percentage: ``"x%"`` is x; a bare number <= 1 is times 100; else 0."""
    text = F.col(c) if isinstance(c, str) else c
    pct = parse_double(F.regexp_extract(text, r"^(.*)%$", 1))
    bare = parse_double(text)
    value = (
        F.when(text.endswith("%"), pct)
        .when(bare <= 1, bare * 100.0)
        .otherwise(bare)
    )
    return F.coalesce(value, F.lit(0.0))


def kol_audience(notes: DataFrame, top: int = 5) -> DataFrame:
    """Summed audience percentages per dimension; devices, regions and interests keep the top 5."""
    audience = F.col("audience")
    entries = F.concat(
        F.transform(audience["gender"], lambda e: F.struct(F.lit("gender").alias("dimension"), e["name"].alias("name"), e["ratio"].alias("ratio"))),
        F.transform(audience["age"], lambda e: F.struct(F.lit("age").alias("dimension"), e["name"].alias("name"), e["ratio"].alias("ratio"))),
        F.transform(
            audience["device"],
            lambda e: F.struct(
                F.lit("device").alias("dimension"),
                F.concat(F.upper(F.substring(e["name"], 1, 1)), F.lower(F.substr(e["name"], F.lit(2)))).alias("name"),
                e["ratio"].alias("ratio"),
            ),
        ),
        F.transform(audience["region"], lambda e: F.struct(F.lit("region").alias("dimension"), e["name"].alias("name"), e["ratio"].alias("ratio"))),
        F.transform(audience["interest"], lambda e: F.struct(F.lit("interest").alias("dimension"), e["name"].alias("name"), e["ratio"].alias("ratio"))),
    )
    rows = notes.select(F.inline(entries)).filter(F.col("name").isNotNull())
    sums = rows.groupBy("dimension", "name").agg(F.sum(parse_pct(F.col("ratio"))).alias("pct_sum"))
    ranked = sums.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("dimension").orderBy(F.col("pct_sum").desc(), F.col("name").asc())),
    )
    keep = F.col("dimension").isin("gender", "age") | (F.col("rank") <= top)
    return ranked.filter(keep).select("dimension", "name", "pct_sum", F.col("rank").cast("int"))


def kol_traffic_mix(prepared: DataFrame) -> DataFrame:
    """Impressions split by origin and interactions split by kind (eight rows)."""
    parts = (
        ("impressions", "organic", "organic_impressions"),
        ("impressions", "paid", "paid_impressions"),
        ("impressions", "boosted", "boosted_impressions"),
        ("interactions", "likes", "likes"),
        ("interactions", "collects", "collects"),
        ("interactions", "comments", "comments"),
        ("interactions", "shares", "shares"),
        ("interactions", "follows", "follows"),
    )
    sums = prepared.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{g}_{p}") for g, p, c in parts])
    return sums.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(g).alias("group"), F.lit(p).alias("part"), F.col(f"{g}_{p}").alias("value"))
                    for g, p, _ in parts
                ]
            )
        )
    )


def kol_components(notes: DataFrame) -> DataFrame:
    """One row per note and component slot with a type, after the display fallbacks."""
    slots = notes.select("account_id", "note_id", F.inline("components")).filter(F.col("type").isNotNull())
    return slots.select(
        "account_id",
        "note_id",
        "slot",
        "type",
        F.coalesce("text", F.lit("—")).alias("label"),
        F.coalesce("impressions", F.lit("0")).alias("exposure"),
        F.coalesce("clicks", F.lit("0")).alias("clicks"),
        F.coalesce("rate", F.lit("0.0%")).alias("rate"),
    )
