"""Ready-to-run jobs: each reads the stored tables of one folder and returns a result.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the Parquet
tables (``shop_orders.parquet``, ``wechat_payloads.parquet``, ...), applies
the default parameters of its report, and returns a lazy DataFrame.  The
operators they call take DataFrames and parameters, for use on any data.
Reports on order exports first classify all lines and store the outcome.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import articles as art
from marketlens.operators import content, kol
from marketlens.operators import customers as cust
from marketlens.operators import identity as ident
from marketlens.operators import impact as imp
from marketlens.operators import retention as ret
from marketlens.operators import reports, sales, sql, topics
from marketlens.plans import content_upsert as cup
from marketlens.plans import order_load
from marketlens.plans import wechat_sync as wsync
from marketlens.session import checkpoint_root
from marketlens.sources import exports, sheets
from marketlens.sources.tables import read_table
from marketlens.sources.wechat import flatten_deliveries


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_orders")


# ---------------------------------------------------------------- sales
def order_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures for 2025."""
    return sales.order_overview(_orders(spark, base_dir), dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def top_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.top_skus(_orders(spark, base_dir), dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def top_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.top_provinces(_orders(spark, base_dir), dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def top_provinces_by_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.top_provinces_by_customers(_orders(spark, base_dir), dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def latest_order_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.latest_order_date(_orders(spark, base_dir))


def kpi_period_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.kpi_period_compare(_orders(spark, base_dir))


def revenue_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.revenue_by_platform(_orders(spark, base_dir))


def revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.revenue_by_month(_orders(spark, base_dir))


def field_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.field_coverage(_orders(spark, base_dir))


def browse_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders mentioning 西湖区 priced 100-500 on Youzan or JD, second page of 100."""
    return sales.browse_orders(
        _orders(spark, base_dir),
        search="西湖区",
        price_between=(100, 500),
        platforms=["youzan", "jd"],
        offset=100,
        limit=1000,
    )


# ------------------------------------------------------------ retention
H2_2025 = (dt.date(2025, 7, 1), dt.date(2025, 12, 31))
H1_2025 = (dt.date(2025, 1, 1), dt.date(2025, 6, 30))


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ret.segment_summary(_orders(spark, base_dir), *H2_2025)


def segment_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return ret.segment_daily(_orders(spark, base_dir), *H2_2025)


def segment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ret.segment_rows(_orders(spark, base_dir), *H2_2025, cap=5000)


def repurchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return ret.repurchase_rate(_orders(spark, base_dir), *H1_2025, window_days=90)


def purchase_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return ret.purchase_frequency(_orders(spark, base_dir), *H1_2025)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return ret.cohort_retention(_orders(spark, base_dir), max_offset=12)


def cohort_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    return ret.cohort_cumulative(_orders(spark, base_dir), max_offset=12)


def cohort_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ret.cohort_report(_orders(spark, base_dir), max_offset=12)


# ------------------------------------------------------------ customers
def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.customer_summary(_orders(spark, base_dir), min_orders=2, offset=0, limit=20000)


def customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.customer_orders(_orders(spark, base_dir), "17700001000")


def customer_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.customer_daily_spend(_orders(spark, base_dir))


def customers_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.customers_by_province(_orders(spark, base_dir))


def upsert_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.upsert_customers(_orders(spark, base_dir)).drop("first_id")


# ------------------------------------------------------------- identity
def customer_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    return ident.customer_phones(_orders(spark, base_dir))


def identity_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return ident.identity_exact(ident.customer_phones(_orders(spark, base_dir)))


def identity_fuzzy(spark: SparkSession, base_dir: str) -> DataFrame:
    return ident.identity_fuzzy(ident.customer_phones(_orders(spark, base_dir)))


def identity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ident.identity_summary(ident.customer_phones(_orders(spark, base_dir)))


def identity_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    return ident.identity_membership(ident.customer_phones(_orders(spark, base_dir)))


# --------------------------------------------------------------- wechat
H1_2026 = (dt.date(2026, 1, 1), dt.date(2026, 6, 30))


def _payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wechat_payloads")


def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return wsync.daily_metrics(_payloads(spark, base_dir))


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return wsync.wechat_posts_table(_payloads(spark, base_dir))


def flatten_wechat_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_deliveries(_payloads(spark, base_dir))


def upsert_wechat_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _posts(spark, base_dir)


def sync_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return wsync.sync_run_summary(_payloads(spark, base_dir))


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return art.latest_snapshot(_metrics(spark, base_dir), *H1_2026)


def wechat_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    accounts = read_table(spark, base_dir, "media_accounts")
    return art.wechat_posts(_posts(spark, base_dir), _metrics(spark, base_dir), accounts, *H1_2026)


def wechat_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return art.wechat_overview(_metrics(spark, base_dir), *H1_2026)


def post_metric_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return art.post_metric_series(_metrics(spark, base_dir))


def source_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return art.source_breakdown(_metrics(spark, base_dir), *H1_2026)


def source_by_post(spark: SparkSession, base_dir: str) -> DataFrame:
    return art.source_by_post(_metrics(spark, base_dir), *H1_2026)


def article_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    metrics = _metrics(spark, base_dir)
    accounts = read_table(spark, base_dir, "media_accounts")
    rows = art.article_rows(_posts(spark, base_dir), metrics, accounts, *H1_2026)
    return art.article_diagnosis(rows, art.wechat_overview(metrics, *H1_2026))


TRAFFIC_RANGE = (dt.date(2025, 7, 1), dt.date(2026, 6, 30))


def traffic_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    traffic = read_table(spark, base_dir, "article_traffic")
    return art.traffic_articles(traffic, read_table(spark, base_dir, "media_accounts"), *TRAFFIC_RANGE)


def traffic_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return art.traffic_overview(read_table(spark, base_dir, "article_traffic"), *TRAFFIC_RANGE)


def traffic_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return art.traffic_monthly(read_table(spark, base_dir, "article_traffic"))


def tag_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.tag_topics(_posts(spark, base_dir), read_table(spark, base_dir, "topic_keywords"))


def topic_source_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    tags = topics.tag_topics(_posts(spark, base_dir), read_table(spark, base_dir, "topic_keywords"))
    return topics.topic_source_matrix(tags, art.source_by_post(_metrics(spark, base_dir), *H1_2026))


IMPACT_RANGE = (dt.date(2025, 1, 1), dt.date(2026, 3, 31))


def _impact(spark: SparkSession, base_dir: str) -> DataFrame:
    metrics = _metrics(spark, base_dir)
    posts = imp.impact_posts(_posts(spark, base_dir), art.latest_snapshot(metrics), *IMPACT_RANGE)
    return imp.content_impact(posts, _orders(spark, base_dir), window_days=7)


def content_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return _impact(spark, base_dir)


def impact_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return imp.impact_summary(_impact(spark, base_dir))


def impact_top_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return imp.impact_top_posts(_impact(spark, base_dir))


def impact_quadrants(spark: SparkSession, base_dir: str) -> DataFrame:
    return imp.impact_quadrants(_impact(spark, base_dir))


# ------------------------------------------------------- content sheets
def _sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sheet_rows")


def _xhs(spark: SparkSession, base_dir: str) -> DataFrame:
    return cup.xhs_posts(_sheets(spark, base_dir))


def _rated(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.engagement_rates(_xhs(spark, base_dir).drop("_version"), content.XHS)


def _notes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cup.pgy_notes(_sheets(spark, base_dir))


def list_content(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = [
        "seq",
        "account_id",
        "title",
        "publish_date",
        "genre",
        "impressions",
        "views",
        "likes",
        "comments",
        "collects",
        "new_followers",
        "shares",
    ]
    return content.list_content(_xhs(spark, base_dir), ("account_id", 11), limit=200).select(*cols)


def engagement_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = [
        "account_id",
        "title",
        "publish_date",
        "genre",
        "impressions",
        "views",
        "cover_click_rate",
        "likes",
        "comments",
        "collects",
        "new_followers",
        "shares",
        "avg_watch_time",
        "engagement",
        "collect_rate",
        "like_rate",
        "comment_rate",
        "follower_rate",
        "engagement_rate",
    ]
    return _rated(spark, base_dir).select(*cols)


def content_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.content_summary(_rated(spark, base_dir))


def conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.conversion_funnel(_rated(spark, base_dir))


def top_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.top_posts(_rated(spark, base_dir))


def rate_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.rate_histogram(_rated(spark, base_dir))


def rate_quadrants(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.rate_quadrants(_rated(spark, base_dir))


def genre_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.genre_performance(_rated(spark, base_dir))


def watch_time_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.watch_time_by_genre(_rated(spark, base_dir))


def publish_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.publish_trend(_rated(spark, base_dir))


def weekday_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.weekday_pattern(_rated(spark, base_dir))


def topic_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.topic_performance(_xhs(spark, base_dir), read_table(spark, base_dir, "topic_keywords"))


# ---------------------------------------------------------- influencers
def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.prepare_notes(_notes(spark, base_dir))


def kol_note_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.kol_note_tags(_prepared(spark, base_dir))


def kol_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.kol_kpis(_prepared(spark, base_dir))


def kol_top_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.kol_top_notes(_prepared(spark, base_dir))


def kol_by_note_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.kol_by_note_type(_prepared(spark, base_dir))


def kol_bloggers(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.kol_bloggers(_notes(spark, base_dir))


def kol_blogger_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.kol_blogger_roi(_prepared(spark, base_dir))


def kol_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.kol_campaigns(_notes(spark, base_dir))


def kol_campaign_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.kol_campaign_roi(_prepared(spark, base_dir))


def kol_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.kol_audience(_notes(spark, base_dir))


def kol_traffic_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.kol_traffic_mix(_prepared(spark, base_dir))


def kol_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return kol.kol_components(_notes(spark, base_dir))


# -------------------------------------------------------- order exports
def _classified(spark: SparkSession, base_dir: str) -> order_load.Classified:
    """All export lines with their verdicts, worked out once and stored below the checkpoint folder."""
    path = f"{checkpoint_root(spark)}/classified-{uuid4().hex}"
    return order_load.classify_once(spark, read_table(spark, base_dir, "export_lines"), _orders(spark, base_dir), path)


def detect_platforms(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.detect_platforms(read_table(spark, base_dir, "export_lines")).drop("error", "copies")


def normalize_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "export_lines")
    narrow = exports.order_lines(exports.detected_lines(lines, exports.detect_platforms(lines)))
    return exports.normalize_orders(narrow).select(*exports.CANDIDATE_COLUMNS)


def validate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _classified(spark, base_dir)
    return c.verdicts.select(*exports.LINE_KEY, "platform", "order_id", "valid", "reason")


def dedup_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _classified(spark, base_dir)
    return c.candidates.filter(F.col("valid")).select(*exports.LINE_KEY, "order_id", "status")


def raw_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_load.raw_lineage(_classified(spark, base_dir))


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_load.rejected_rows(_classified(spark, base_dir))


def batch_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_load.batch_history(order_load.ledger(_classified(spark, base_dir)), limit=10)


def upload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _classified(spark, base_dir)
    appended = c.candidates.filter(F.col("status") == "inserted")
    return order_load.upload_summary(_orders(spark, base_dir), appended, order_load.ledger(c))


def order_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_load.order_raw_rows(order_load.raw_lineage(_classified(spark, base_dir)))


# -------------------------------------------------------------- reports
def audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    logs = read_table(spark, base_dir, "operation_log")
    return reports.audit_log(logs, read_table(spark, base_dir, "app_users"), limit=100)


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "pipeline_runs")
    return reports.run_history(runs, read_table(spark, base_dir, "media_accounts"), limit=50)


def collector_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "pipeline_runs")
    return reports.collector_freshness(runs, dt.datetime(2026, 7, 1), stale_hours=30)


# Example console query: orders and revenue per platform.
REVENUE_BY_PLATFORM_SQL = """
SELECT platform, count(*) AS orders, round(sum(price), 2) AS revenue
FROM shop_orders
GROUP BY platform
ORDER BY revenue DESC, platform
"""


def run_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The console's revenue-per-platform example, run within five minutes and logged below the checkpoint folder."""
    tables = {"shop_orders": _orders(spark, base_dir)}
    return sql.run_logged(spark, REVENUE_BY_PLATFORM_SQL, tables, f"{checkpoint_root(spark)}/console-log", seconds=300)


# ------------------------------------------- reports added beyond the list
def _zhihu_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = cup.zhihu_posts(_sheets(spark, base_dir)).drop("_version")
    return content.engagement_rates(posts, content.ZHIHU)


def zhihu_engagement_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zhihu posts zero-filled with engagement and like, collect, comment, share rates over reads."""
    cols = [
        "content_type",
        "title",
        "publish_date",
        "reads",
        "plays",
        "likes",
        "favorites",
        "comments",
        "collects",
        "shares",
        "engagement",
        "like_rate",
        "collect_rate",
        "comment_rate",
        "share_rate",
        "engagement_rate",
    ]
    return _zhihu_rated(spark, base_dir).select(*cols)


def zhihu_content_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Zhihu content type: totals, mean reads, qualified rates (reads >= 100), top post, flags."""
    return content.zhihu_summary(_zhihu_rated(spark, base_dir))


def zhihu_top_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Zhihu content type: top ten by reads, collects, and qualified collect and like rates."""
    q = content.qualified(content.ZHIHU)
    rankings = {
        "reads": (F.col("reads"), F.lit(True)),
        "collects": (F.col("collects"), F.lit(True)),
        "collect_rate": (F.col("collect_rate"), q),
        "like_rate": (F.col("like_rate"), q),
    }
    ties = [F.col("title").asc(), F.col("publish_date").asc()]
    return content.rank_posts(_zhihu_rated(spark, base_dir), rankings, ties, ["title", "publish_date"], by="content_type")


def wechat_top_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten WeChat articles (2026 H1) by readers, sharers and qualified share rate (readers >= 50)."""
    accounts = read_table(spark, base_dir, "media_accounts")
    rows = art.article_rows(_posts(spark, base_dir), _metrics(spark, base_dir), accounts, *H1_2026)
    rated = content.engagement_rates(rows, content.WECHAT)
    rankings = {
        "readers": (F.col("read_user_count"), F.lit(True)),
        "sharers": (F.col("share_user_count"), F.lit(True)),
        "share_rate": (F.col("share_rate"), content.qualified(content.WECHAT)),
    }
    ties = [F.col("account_id").asc(), F.col("external_id").asc()]
    return content.rank_posts(rated, rankings, ties, ["account_id", "external_id", "title"])


def sheet_file_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed content sheet: valid rows and ok, or failed when no row is valid."""
    rows = _sheets(spark, base_dir)
    parts = [
        sheets.file_status(rows, sheets.parse_xhs(rows), "xhs").withColumn("source", F.lit("xhs")),
        sheets.file_status(rows, sheets.parse_zhihu(rows), "zhihu").withColumn("source", F.lit("zhihu")),
        sheets.file_status(rows, sheets.pgy_rows(rows), "pgy").withColumn("source", F.lit("pgy")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", "file_name", "uploaded_at", "valid_rows", "status")


def zhihu_rate_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zhihu posts with at least 100 reads per 0.01-wide bin of engagement rate."""
    rated = _zhihu_rated(spark, base_dir)
    return content.rate_histogram(rated, 0.01, value="engagement_rate", scope=content.qualified(content.ZHIHU))


def wechat_rate_quadrants(spark: SparkSession, base_dir: str) -> DataFrame:
    """WeChat articles (2026 H1) with a finish rate and readers, against mean finish and share rates."""
    accounts = read_table(spark, base_dir, "media_accounts")
    rows = art.article_rows(_posts(spark, base_dir), _metrics(spark, base_dir), accounts, *H1_2026)
    rated = content.engagement_rates(rows, content.WECHAT)
    scope = F.col("finish_rate").isNotNull() & (F.col("read_user_count") > 0)
    return content.rate_quadrants(
        rated, x=("finish_rate", "finish"), y=("share_rate", "share"), scope=scope, keys=("account_id", "external_id")
    )


def zhihu_list_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest 200 Zhihu articles by publish date, then title."""
    posts = cup.zhihu_posts(_sheets(spark, base_dir)).drop("_version", "created_at", "updated_at")
    listed = content.list_content(posts, ("content_type", "article"), limit=200)
    return listed.select("seq", *posts.columns)


def pgy_list_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest 500 influencer notes of account 21 by publish date, then title and note id."""
    notes = _notes(spark, base_dir).select(
        "account_id", "note_id", "note_title", "publish_date", "blogger_nickname", "note_type", "impressions", "interactions"
    )
    listed = content.list_content(notes, ("account_id", 21), limit=500, title="note_title", key="note_id")
    return listed.select("seq", *notes.columns)


def _all_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    accounts = read_table(spark, base_dir, "media_accounts")
    return art.article_rows(_posts(spark, base_dir), _metrics(spark, base_dir), accounts)


def wechat_publish_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publish date, WeChat articles with their readers and sharers."""
    return art.article_publish_trend(_all_articles(spark, base_dir))


def zhihu_publish_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per content type and publish date, Zhihu posts with reads and likes, next to that weekday's usual figures."""
    return content.publish_trend_by_type(_zhihu_rated(spark, base_dir))


def channel_topic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How title topics perform on WeChat, XHS and Zhihu."""
    zhihu = cup.zhihu_posts(_sheets(spark, base_dir))
    keywords = read_table(spark, base_dir, "topic_keywords")
    return topics.channel_topics(_all_articles(spark, base_dir), _xhs(spark, base_dir), zhihu, keywords)


def content_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store orders and revenue in the week before and after every post of all three platforms."""
    wechat = imp.impact_posts(_posts(spark, base_dir), art.latest_snapshot(_metrics(spark, base_dir)))
    posts = imp.channel_posts(wechat, _xhs(spark, base_dir), cup.zhihu_posts(_sheets(spark, base_dir)))
    return imp.content_impact(posts, _orders(spark, base_dir), window_days=7)
