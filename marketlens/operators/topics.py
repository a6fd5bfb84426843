"""Topic tagging by title keywords, and per-topic reports.

The keyword map is a small dimension.  It is folded into a single row
(one array of topics, each with its lower-cased keywords), attached to every
post through a one-row broadcast, and matched with higher-order array
functions, so tagging runs inside whole-stage code generation with no
Python and no pairing of posts with keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import half_even, ratio
from marketlens.operators.common import with_scalars

# Topic of a post that matches no keyword.
OTHER_TOPIC = "其他"


def keyword_map(topic_keywords: DataFrame) -> DataFrame:
    """One row: ``topics`` = array of (topic_order, topic, keywords) in topic order."""
    per_topic = (
        topic_keywords.filter(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
        .groupBy("topic")
        .agg(
            F.min("topic_order").alias("topic_order"),
            F.array_distinct(F.collect_list(F.lower("keyword"))).alias("keywords"),
        )
    )
    return per_topic.agg(
        F.array_sort(F.collect_list(F.struct("topic_order", "topic", "keywords"))).alias("_topics")
    )


def tag_titles(posts: DataFrame, topic_keywords: DataFrame, title_col: str = "title") -> DataFrame:
    """Add ``topic`` and ``topic_rank``: one row per matched topic, or 其他.

    A topic matches when any of its keywords is a literal substring of the
    title after lower-casing both.  No match, an empty title or an empty
    keyword map gives one row with topic 其他 and NULL rank.
    """
    title = F.lower(F.coalesce(F.col(title_col), F.lit("")))
    topics = F.coalesce(F.col("_topics"), F.array())
    matched = F.filter(topics, lambda t: F.exists(t["keywords"], lambda k: F.instr(title, k) > 0))
    tagged = with_scalars(posts, keyword_map(topic_keywords)).withColumn("_matched", matched).drop("_topics")
    exploded = tagged.withColumn("_t", F.explode_outer("_matched")).drop("_matched")
    return exploded.withColumn("topic", F.coalesce(F.col("_t.topic"), F.lit(OTHER_TOPIC))).withColumn(
        "topic_rank", F.col("_t.topic_order").cast("int")
    ).drop("_t")


def tag_topics(posts: DataFrame, topic_keywords: DataFrame) -> DataFrame:
    """(account_id, external_id, topic, topic_rank) for each article and matched topic."""
    keyed = posts.select("account_id", "external_id", "title")
    return tag_titles(keyed, topic_keywords).select("account_id", "external_id", "topic", "topic_rank")


def topic_performance(
    posts: DataFrame,
    topic_keywords: DataFrame,
    base: str = "views",
    likes: str = "likes",
    collects: str = "collects",
) -> DataFrame:
    """Per topic: posts, total and mean base count, mean likes and mean collects.

    A post counts fully in each of its topics; NULL counts are 0.
    """
    filled = posts.select(
        "title",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in dict.fromkeys((base, likes, collects))],
    )
    tagged = tag_titles(filled, topic_keywords)
    return tagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(base).cast("bigint").alias(f"{base}_sum"),
        half_even(F.avg(base), 1).alias(f"{base}_mean"),
        half_even(F.avg(likes), 1).alias("likes_mean"),
        half_even(F.avg(collects), 1).alias("collects_mean"),
    )


def topic_source_matrix(tags: DataFrame, sources: DataFrame) -> DataFrame:
    """Readers per (topic, scene), each scene's share of its topic, and scene totals.

    ``tags`` comes from :func:`tag_topics`, ``sources`` from
    ``source_by_post``; articles without sources are skipped.
    """
    cells = (
        tags.join(sources, ["account_id", "external_id"])
        .groupBy("topic", "scene")
        .agg(F.sum("users").cast("bigint").alias("users"))
    )
    per_topic = cells.groupBy("topic").agg(F.sum("users").alias("_topic_users"))
    per_scene = cells.groupBy("scene").agg(F.sum("users").cast("bigint").alias("scene_total"))
    return (
        cells.join(per_topic, "topic")
        .join(per_scene, "scene")
        .select("topic", "scene", "users", ratio("users", "_topic_users", 0.0).alias("topic_share"), "scene_total")
    )


def channel_topics(articles: DataFrame, xhs: DataFrame, zhihu: DataFrame, topic_keywords: DataFrame) -> DataFrame:
    """Per platform, content type (Zhihu only) and topic: posts, reads and means per post.

    A post counts fully in each of its topics; NULL counts are 0.
    """
    counts = {
        "wechat": (articles, ("read_user_count", "like_user", "collection_user", "share_user_count")),
        "xhs": (xhs, ("views", "likes", "collects", "shares")),
        "zhihu": (zhihu, ("reads", "likes", "collects", "shares")),
    }
    posts = None
    for source, (df, columns) in counts.items():
        kind = F.col("content_type") if source == "zhihu" else F.lit(None).cast("string")
        filled = [
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(name)
            for c, name in zip(columns, ("reads", "likes", "collects", "shares"), strict=True)
        ]
        part = df.select(F.lit(source).alias("source"), kind.alias("content_type"), "title", *filled)
        posts = part if posts is None else posts.unionByName(part)
    means = [half_even(F.avg(c), 1).alias(f"{c}_mean") for c in ("reads", "likes", "collects", "shares")]
    return (
        tag_titles(posts, topic_keywords)
        .groupBy("source", "content_type", "topic")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("reads").alias("reads_sum"), *means)
    )
