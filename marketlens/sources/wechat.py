"""Landed article-statistics deliveries: flattening to one row per article and day.

A delivery is one API response for an account and a publish day.  It holds
articles, each with a list of daily details whose counters are cumulative
up to that day.  The same article and day arrive in several deliveries,
later ones correcting earlier ones; flattening keeps every copy and tells
them apart by ``fetched_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counter fields of a daily detail and their names in the metrics table.
COUNTERS = (
    ("read_user", "read_user_count"),
    ("share_user", "share_user_count"),
    ("like_user", "like_user"),
    ("comment_count", "comment_count"),
    ("collection_user", "collection_user"),
    ("zaikan_user", "zaikan_user"),
    ("read_subscribe_user", "read_subscribe_user"),
    ("praise_money", "praise_money"),
)

UNTITLED = "Untitled"


def leading_date(c: Column | str) -> Column:
    """The first 10 characters as an ISO date; anything else is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


#: Articles as the statistics API answers with them.
ARTICLES = (
    "array<struct<msgid:string,ref_date:string,title:string,content_url:string,publish_type:int,detail_list:array<struct<"
    "stat_date:string,read_user:bigint,share_user:bigint,like_user:bigint,comment_count:bigint,"
    "collection_user:bigint,zaikan_user:bigint,read_subscribe_user:bigint,praise_money:bigint,"
    "read_avg_activetime:double,read_delivery_rate:double,read_finish_rate:double,"
    "read_jump_position:string,read_user_source:array<struct<scene_desc:string,user_count:bigint>>>>>>"
)
#: A landed response: whose it is, when it came, and the API's answer as JSON text.
RESPONSES = "account_id bigint, fetched_at timestamp_ntz, body string"


def is_json_object(text: Column) -> Column:
    """Whether the text is one complete JSON object and nothing else; null is not."""
    # Text that follows the object, or ends the list, keeps the mark from being the second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant"))
    return F.coalesce(kind.startswith("OBJECT") & (F.try_variant_get(parsed, "$[1]", "string") == "end"), F.lit(False))


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deliveries read from the answers' ``list``, and the responses whose body is broken, with their text.

    Fields that an answer leaves out are null.  The publish day asked for is
    the latest of its articles.  An object without a list has no articles.
    """
    checked = responses.withColumn("whole", is_json_object(F.col("body")))
    answer = F.from_json("body", f"struct<list:{ARTICLES}>")["list"]
    days = F.transform("articles", lambda article: leading_date(article["ref_date"]))
    good = checked.where("whole").select("account_id", "fetched_at", answer.alias("articles"))
    return good.select("account_id", F.array_max(days).alias("ref_date"), "fetched_at", "articles"), checked.where("NOT whole").drop("whole")


def articles(payloads: DataFrame) -> DataFrame:
    """One row per article of each delivery, with the delivery's identity."""
    return payloads.select(
        "account_id",
        "fetched_at",
        F.col("ref_date").alias("delivery_ref_date"),
        F.explode("articles").alias("a"),
    ).select(
        "account_id",
        "fetched_at",
        "delivery_ref_date",
        F.col("a.msgid").alias("external_id"),
        F.col("a.title").alias("raw_title"),
        F.coalesce(F.col("a.title"), F.lit(UNTITLED)).alias("title"),
        leading_date("a.ref_date").alias("publish_date"),
        F.col("a.content_url").alias("url"),
        F.col("a.detail_list").alias("detail_list"),
    )


def flatten_deliveries(payloads: DataFrame, keep_sources: bool = False) -> DataFrame:
    """One row per daily detail of each article of each delivery.

    Details without a ``stat_date`` are dropped.  Missing counters become 0,
    rates and read time stay NULL, a missing title is ``Untitled``.
    """
    details = articles(payloads).select(
        "account_id",
        "fetched_at",
        "external_id",
        "title",
        "publish_date",
        "url",
        F.explode("detail_list").alias("d"),
    )
    details = details.filter(F.col("d.stat_date").isNotNull())
    cols = [
        "account_id",
        "fetched_at",
        "external_id",
        "title",
        "publish_date",
        "url",
        leading_date("d.stat_date").alias("metric_date"),
        *[F.coalesce(F.col(f"d.{src}"), F.lit(0)).cast("bigint").alias(dst) for src, dst in COUNTERS],
        F.col("d.read_avg_activetime").cast("double").alias("read_avg_time"),
        F.col("d.read_delivery_rate").cast("double").alias("read_delivery_rate"),
        F.col("d.read_finish_rate").cast("double").alias("read_finish_rate"),
    ]
    if keep_sources:
        cols.append(F.col("d.read_user_source").alias("read_user_source"))
    return details.select(*cols)
