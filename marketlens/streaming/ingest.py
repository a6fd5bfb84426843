"""Continuous ingestion with Structured Streaming.

All jobs read a landing folder as a file stream and hand each micro-batch
to ``foreachBatch``.  State lives in the output tables, never in a
watermark: duplicates and corrections can be any age, so nothing may be
dropped as late.  Every write of a micro-batch goes to folders named by its
batch id, so when Spark replays a batch after a failure or restart it
rewrites the same folders and nothing is counted twice; progress is kept
in the checkpoint.

* :func:`start_order_ingest` runs the order-export load on files as they
  land (one landed Parquet file per export file, so files arrive whole).
* :func:`start_sheet_ingest` merges content export sheets into the current
  posts of their source.
* :func:`start_metric_sync` appends each batch's article and metric rows to
  logs; the current tables are the "latest wins" reduction over the logs,
  which gives the same result however deliveries are split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans import content_upsert, order_load, store, wechat_sync
from marketlens.plans.wechat_sync import METRIC_COLUMNS, POST_COLUMNS
from marketlens.sources.wechat import ARTICLES, RESPONSES

EXPORT_LINE_SCHEMA = (
    "file_name string, uploaded_at timestamp_ntz, uploaded_by string, expected_platform string, "
    "file_sha256 string, row_number int, cells map<string,string>"
)


def start_order_ingest(
    spark: SparkSession,
    landing_dir: str,
    base_orders: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Load export files continuously as they land in ``landing_dir``.

    Files must land in upload order.  Each micro-batch is loaded against
    the base orders plus every earlier batch, and writes its orders,
    lineage, rejects, customers and ledger under ``root`` by batch id.
    """
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir).select(*[f.split()[0] for f in EXPORT_LINE_SCHEMA.split(", ")])

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        order_load.load(batch.sparkSession, batch, base_orders, root, int(batch_id))

    writer = lines.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def order_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    """Every ledger row written by the order loads below ``root``."""
    found = order_load.read_appended(spark, root, "ledger")
    return None if found is None else found.select(*order_load.LEDGER_COLUMNS)


SHEET_ROW_SCHEMA = (
    "file_name string, source string, account_id bigint, content_type string, uploaded_at timestamp_ntz, "
    "row_number int, cells array<string>"
)


def start_sheet_ingest(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current posts of all content sources up to date with export sheets as they land.

    A sheet lands whole, in one Parquet file with others or alone, and in any
    order.  Each micro-batch merges into the buckets of its posts; read the
    results with :func:`content_upsert.current_posts` and
    :func:`content_upsert.sheet_ledger`.
    """
    reader = spark.readStream.schema(SHEET_ROW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        content_upsert.ingest_sheets(batch.sparkSession, batch, root, int(batch_id))

    writer = reader.parquet(landing_dir).writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


PAYLOAD_SCHEMA = f"account_id bigint, ref_date date, fetched_at timestamp_ntz, articles {ARTICLES}"


def start_response_sync(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge article statistics continuously as API responses land as JSON text, one record a line.

    The tables are those of :func:`wechat_sync.sync_responses` over all records.
    """
    reader = spark.readStream.schema(RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        wechat_sync.sync_responses(batch.sparkSession, batch, root, int(batch_id))

    writer = reader.json(landing_dir).writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def append_metric_batch(payloads: DataFrame, root: str, batch_id: int) -> None:
    """Append one batch's candidate article and metric rows to the logs below ``root``."""
    store.write_version(wechat_sync.metric_candidates(payloads), f"{root}/metric_log", batch_id)
    store.write_version(wechat_sync.post_candidates(payloads), f"{root}/post_log", batch_id)


def start_metric_sync(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge article-statistics deliveries continuously as they land."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deliveries = reader.parquet(landing_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        append_metric_batch(batch, root, int(batch_id))

    writer = deliveries.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _log(spark: SparkSession, root: str, name: str, after: int | None = None) -> DataFrame | None:
    found = [v for v in store.versions(spark, f"{root}/{name}") if after is None or v > after]
    if not found:
        return None
    return spark.read.parquet(*[store.version_path(f"{root}/{name}", v) for v in found])


def _compacted(spark: SparkSession, root: str, name: str) -> tuple[int | None, DataFrame | None]:
    upto = store.latest_version(spark, f"{root}/{name}_compacted")
    if upto is None:
        return None, None
    return upto, spark.read.parquet(store.version_path(f"{root}/{name}_compacted", upto))


def _merged_metrics(spark: SparkSession, root: str) -> DataFrame | None:
    upto, base = _compacted(spark, root, "metric_log")
    recent = _log(spark, root, "metric_log", after=upto)
    if base is None and recent is None:
        return None
    if recent is None:
        return base
    return wechat_sync.merge_metrics(recent, base)


def _merged_posts(spark: SparkSession, root: str) -> DataFrame | None:
    upto, base = _compacted(spark, root, "post_log")
    recent = _log(spark, root, "post_log", after=upto)
    if base is None and recent is None:
        return None
    if recent is None:
        return base
    return wechat_sync.merge_posts(recent, base)


def current_metrics(spark: SparkSession, root: str) -> DataFrame | None:
    """The daily metrics table: latest delivery per (account, article, day).

    Reads the newest compacted version plus the log batches after it.
    """
    merged = _merged_metrics(spark, root)
    return None if merged is None else merged.select(*METRIC_COLUMNS)


def current_posts(spark: SparkSession, root: str) -> DataFrame | None:
    """The article table: latest non-empty field values over the compacted version and later batches."""
    merged = _merged_posts(spark, root)
    return None if merged is None else merged.select(*POST_COLUMNS)


def compact_logs(spark: SparkSession, root: str) -> int | None:
    """Fold every log batch written so far into one reduced version of each table.

    The compacted rows keep their delivery versions, so batches that arrive
    later still merge correctly.  Old batch folders are left in place;
    readers skip every batch at or below the compacted version.  Returns
    the highest batch id folded in.
    """
    upto = store.latest_version(spark, f"{root}/metric_log")
    if upto is None:
        return None
    metrics, posts = _merged_metrics(spark, root), _merged_posts(spark, root)
    store.write_version(metrics, f"{root}/metric_log_compacted", upto)
    if posts is not None:
        store.write_version(posts, f"{root}/post_log_compacted", upto)
    return upto
