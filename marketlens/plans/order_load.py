"""Loading shop export files into the stored orders, lineage, quarantine and ledger.

The load classifies every source line once:

* lines of files whose platform cannot be detected (or contradicts the
  stated one) fail with their file;
* the rest are normalised into order candidates and validated;
* a valid candidate is ``inserted`` unless its order_id is already stored
  or an earlier candidate (by upload time, file, row) carries it, in which
  case it is a ``duplicate``; first wins and nothing stored changes.

The per-line classes drive every output: appended orders, lineage rows with
a content hash, rejected lines with their reason, the customer dimension
and one ledger row per file.  :func:`classify` is one lazy plan;
:func:`classify_once` writes its steps, and loads and reports start from them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.common import top_k, with_scalars
from marketlens.operators.customers import upsert_customers
from marketlens.plans import buckets, store
from marketlens.sources import exports
from marketlens.sources.exports import FILE_KEY, LINE_KEY

ORDER_TABLE_COLUMNS = ("id", "order_id", "order_date", "customer_key", "platform", *exports.ORDER_COLUMNS[3:])
LEDGER_COLUMNS = (
    "file_name",
    "uploaded_at",
    "platform",
    "status",
    "total_rows",
    "inserted_orders",
    "raw_rows_inserted",
    "duplicate_rows",
    "invalid_rows",
)

#: Rows of a file whose new orders are numbered together.
BLOCK_ROWS = 100_000

#: Older than any version of a table.
FIRST_VERSION = -(1 << 62)


@dataclass
class Classified:
    """The lazily built pieces of one load."""

    lines: DataFrame  # landed lines as given (copies included)
    manifest: DataFrame  # one row per file
    candidates: DataFrame  # validated order candidates with status
    verdicts: DataFrame  # one row per source line of ok files, with its class
    copies: bool = True  # whether a line may have landed more than once


def classify(
    export_lines: DataFrame,
    stored_orders: DataFrame | Callable[[DataFrame], DataFrame],
    keep: Callable[[DataFrame, str], DataFrame] = lambda step, name: step,
    has_copies: Callable[[DataFrame], bool] = lambda manifest: True,
) -> Classified:
    """Detect, normalise, validate and deduplicate one set of landed files.

    ``stored_orders`` may be a function that is given the lines' order ids and
    returns at least those that are stored.  ``keep`` is given each step and its
    name, and returns what the next steps start from, such as a written copy.
    ``has_copies`` tells from the manifest whether copies of lines must be removed.
    """
    manifest = keep(exports.detect_platforms(export_lines), "manifest")
    copies = has_copies(manifest)
    narrow = keep(exports.order_lines(exports.detected_lines(export_lines, manifest), copies), "lines")
    validated = exports.validate_candidates(exports.normalize_orders(narrow))
    stored = stored_orders(narrow.select("order_id")) if callable(stored_orders) else stored_orders
    candidates = keep(dedup_orders(validated, stored), "candidates")
    verdicts = exports.line_verdicts(narrow, candidates, "status")
    line_class = F.when(~F.col("valid"), "invalid").otherwise(F.col("status"))
    verdicts = keep(verdicts.withColumn("line_class", line_class), "verdicts")
    return Classified(export_lines, manifest, candidates, verdicts, copies)


def _with_payload(verdict_rows: DataFrame, c: Classified) -> DataFrame:
    """Attach each line's cells; copies of a landed line collapse to one.

    The join is keyed by the line key, so removing copies afterwards reuses
    its partitioning instead of shuffling the cells again.
    """
    found = verdict_rows.join(c.lines.select(*LINE_KEY, "cells"), list(LINE_KEY))
    return found.dropDuplicates(list(LINE_KEY)) if c.copies else found


def dedup_orders(validated: DataFrame, stored_orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Mark valid candidates ``inserted`` or ``duplicate``; invalid ones keep NULL status.

    A candidate is a duplicate when its key is stored already or an earlier
    valid candidate (by upload time, file, row) has it.  The stored keys are
    reduced to distinct values before the join.
    """
    stored = stored_orders.select(F.col("order_id").alias(key)).distinct().withColumn("_stored", F.lit(True))
    valid = validated.filter(F.col("valid"))
    earlier = Window.partitionBy(key).orderBy("uploaded_at", "file_name", "row_number")
    marked = (
        valid.join(stored, key, "left")
        .withColumn("_n", F.row_number().over(earlier))
        .withColumn(
            "status",
            F.when(F.col("_stored").isNotNull() | (F.col("_n") > 1), "duplicate").otherwise("inserted"),
        )
        .drop("_stored", "_n")
    )
    invalid = validated.filter(~F.col("valid")).withColumn("status", F.lit(None).cast("string"))
    return marked.unionByName(invalid)


def row_hash() -> F.Column:
    """SHA-256 of ``{"platform": ..., "row": {...}}`` as compact, key-sorted JSON.

    Blank cells are written as null; other cells keep their raw text.  Map
    entries are sorted by header so the text does not depend on file order.
    """
    row = F.map_from_entries(F.sort_array(F.map_entries("cells")))
    doc = F.to_json(F.struct(F.col("platform").alias("platform"), row.alias("row")))
    # Quotes within texts are escaped, so a colon before two quotes is always a blank cell.
    return F.sha2(F.replace(doc, F.lit(':""'), F.lit(":null")), 256)


def raw_lineage(c: Classified) -> DataFrame:
    """Every source line of an inserted order, with its payload and content hash."""
    kept = c.verdicts.filter(F.col("line_class") == "inserted").select(*LINE_KEY, "platform", "order_id")
    return _with_payload(kept, c).select(
        *LINE_KEY, "platform", "order_id", row_hash().alias("row_hash"), F.col("cells").alias("payload")
    )


def rejected_lines(c: Classified) -> DataFrame:
    """Rejected lines of loaded files: reason and payload (one row per line)."""
    bad = c.verdicts.filter(F.col("line_class") == "invalid").select(*LINE_KEY, "platform", "reason")
    return _with_payload(bad, c).withColumnRenamed("cells", "payload")


def rejected_rows(c: Classified) -> DataFrame:
    """Rejected lines with the payload spread to one row per header; blanks are NULL."""
    return rejected_lines(c).select(
        *LINE_KEY, "platform", "reason", F.explode("payload").alias("header", "value")
    ).withColumn("value", F.when(F.col("value") != "", F.col("value")))


def inserted_orders(c: Classified, stored_orders: DataFrame) -> DataFrame:
    """Rows to append to the orders table, with ids continuing the stored ones.

    Ids follow load order (upload time, file, row).  Orders are numbered
    within blocks of a file's rows, and each block starts after the orders of
    all earlier ones; only the blocks' counts are summed in a single task.
    """
    fresh = c.candidates.filter(F.col("status") == "inserted").withColumn("_block", F.expr(f"row_number div {BLOCK_ROWS}"))
    block = ["uploaded_at", "file_name", "_block"]
    earlier = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    counts = fresh.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(*block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = fresh.withColumn("_nth", F.row_number().over(Window.partitionBy(*block).orderBy("row_number")))
    numbered = within.join(starts, block).withColumn("_seq", F.col("_start") + F.col("_nth"))
    base = stored_orders.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    return with_scalars(numbered, base).select(
        (F.col("_base") + F.col("_seq")).cast("bigint").alias("id"), *ORDER_TABLE_COLUMNS[1:]
    )


def ledger(c: Classified, errors: bool = False) -> DataFrame:
    """One row per file attempt with counts of source lines in each class.

    With ``errors``, failed files say why.  They carry zero counts.  For completed files the duplicate,
    invalid and inserted line counts add up to ``total_rows``.
    """
    counts = c.verdicts.groupBy(*FILE_KEY).agg(
        F.count(F.when(F.col("line_class") == "inserted", F.lit(1))).alias("raw_rows_inserted"),
        F.count(F.when(F.col("line_class") == "duplicate", F.lit(1))).alias("duplicate_rows"),
        F.count(F.when(F.col("line_class") == "invalid", F.lit(1))).alias("invalid_rows"),
    )
    orders = (
        c.candidates.filter(F.col("status") == "inserted")
        .groupBy(*FILE_KEY)
        .agg(F.count(F.lit(1)).alias("inserted_orders"))
    )
    ok = F.col("status") == "ok"
    zero = F.lit(0).cast("bigint")
    return (
        c.manifest.join(counts, list(FILE_KEY), "left")
        .join(orders, list(FILE_KEY), "left")
        .select(
            *FILE_KEY,
            "platform",
            F.when(ok, "completed").otherwise("failed").alias("status"),
            F.when(ok, F.col("line_count")).otherwise(zero).cast("bigint").alias("total_rows"),
            *[
                F.when(ok, F.coalesce(F.col(n), zero)).otherwise(zero).cast("bigint").alias(n)
                for n in ("inserted_orders", "raw_rows_inserted", "duplicate_rows", "invalid_rows")
            ],
            *(["error"] if errors else []),
        )
    )


def upload_summary(stored_orders: DataFrame, appended: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Per shop platform and overall: stored order count and last completed upload."""
    spark = stored_orders.sparkSession
    orders = stored_orders.select("platform").unionByName(appended.select("platform"))
    per_platform = orders.groupBy("platform").agg(F.count(F.lit(1)).alias("orders"))
    done = ledger_rows.filter(F.col("status") == "completed")
    last = done.groupBy("platform").agg(F.max("uploaded_at").alias("last_upload"))
    labels = spark.createDataFrame([(p,) for p in ("youzan", "jd", "tmall")], "platform string")
    shops = (
        labels.join(F.broadcast(per_platform), "platform", "left")
        .join(F.broadcast(last), "platform", "left")
        .select("platform", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "last_upload")
    )
    overall = orders.agg(F.count(F.lit(1)).alias("orders"))
    overall = with_scalars(overall, done.agg(F.max("uploaded_at").alias("last_upload"))).select(
        F.lit("all").alias("platform"), F.col("orders").cast("bigint"), "last_upload"
    )
    return shops.unionByName(overall)


def order_raw_rows(lineage: DataFrame) -> DataFrame:
    """Source lines behind each inserted order, numbered in file order."""
    per_order = Window.partitionBy("platform", "order_id").orderBy("uploaded_at", "file_name", "row_number")
    return lineage.select(
        "platform",
        "order_id",
        F.row_number().over(per_order).cast("int").alias("line_seq"),
        "file_name",
        "row_number",
        "payload",
    )


def batch_history(ledger_rows: DataFrame, limit: int = 10) -> DataFrame:
    """The newest ledger rows, rank 1 for the latest upload."""
    ranked = top_k(ledger_rows, [F.col("uploaded_at").desc(), F.col("file_name").desc()], limit)
    return ranked.select(F.col("rank").cast("int"), "file_name", "uploaded_at", *LEDGER_COLUMNS[2:])


def last_clearing(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest batch that a clearing of the order tables emptied, or None if they never were.

    Everything up to that batch, the base orders included, no longer counts;
    its folders stay as a backup.
    """
    found = [v for v in store.versions(spark, f"{root}/clearings") if before is None or v < before]
    return found[-1] if found else None


def live_batches(spark: SparkSession, root: str, table: str = "ledger", before: int | None = None) -> list[int]:
    """Finished batches of ``table`` since the last clearing, oldest first."""
    cleared = last_clearing(spark, root, before)
    found = [v for v in store.versions(spark, f"{root}/{table}") if before is None or v < before]
    return [v for v in found if cleared is None or v > cleared]


def current_customers(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest customer dimension of a batch that has a ledger, since the last clearing, or None."""
    found = live_batches(spark, root, before=before)
    return spark.read.parquet(store.version_path(f"{root}/customers", found[-1])) if found else None


def stored_orders_view(spark: SparkSession, base_orders: DataFrame, root: str, before: int | None = None) -> DataFrame:
    """The stored orders: the base table plus every ledgered batch below ``root``.

    With ``before``, only batches older than that id count, so a retried
    batch never sees its own output.  A clearing empties all of it.
    """
    stored = base_orders.select(*ORDER_TABLE_COLUMNS)
    if last_clearing(spark, root, before) is not None:
        stored = stored.limit(0)
    paths = [store.version_path(f"{root}/orders", v) for v in live_batches(spark, root, before=before)]
    if paths:
        stored = stored.unionByName(spark.read.parquet(*paths).select(*ORDER_TABLE_COLUMNS))
    return stored


@dataclass
class StoredIds:
    """The ids of all stored orders, in hash buckets below ``root``, as the batches in ``known`` left them.

    Only batches with a ledger count, so ids of a load that stopped half-way
    never hide an order.  Before the first batch, and after a clearing, the ids
    come from the stored orders themselves.
    """

    spark: SparkSession
    root: str
    stored: DataFrame
    known: list[int]

    def __post_init__(self) -> None:
        done = self.known and self.known[-1] in store.versions(self.spark, f"{self.root}/last_id")
        # No version is older than this one: the table starts anew.
        self.before = self.known[-1] + 1 if done else FIRST_VERSION

    @property
    def indexed(self) -> bool:
        return self.before > FIRST_VERSION

    def among(self, order_ids: DataFrame) -> DataFrame:
        """Stored ids that include all that are in ``order_ids``; buckets without any of those are not read."""
        if not self.indexed:
            return self.stored
        path = f"{self.root}/order_ids"
        return buckets.read(self.spark, path, self.before, buckets.touched(self.spark, path, order_ids, ["order_id"], self.before))

    def last(self) -> DataFrame:
        """One column ``id`` whose largest value is the last id given."""
        return self.spark.read.parquet(store.version_path(f"{self.root}/last_id", self.known[-1])) if self.indexed else self.stored

    def add(self, appended: DataFrame, batch_id: int) -> None:
        """Write the ids as they are after a batch."""
        new = appended.select("order_id") if self.indexed else self.stored.select("order_id").union(appended.select("order_id"))

        def combine(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
            return (incoming if existing is None else existing.union(incoming)).distinct()

        buckets.merge(self.spark, f"{self.root}/order_ids", batch_id, new, ["order_id"], combine, before=self.before)
        last = self.last().select("id").union(appended.select("id")).agg(F.coalesce(F.max("id"), F.lit(0)).alias("id"))
        store.write_version(last, f"{self.root}/last_id", batch_id)


def load(
    spark: SparkSession,
    export_lines: DataFrame,
    base_orders: DataFrame,
    root: str,
    batch_id: int,
) -> dict[str, str]:
    """Load one batch of landed files and write every output under ``root``.

    Appends (orders, lineage, rejects, ledger) go to ``<table>/v=<batch_id>``
    and the customer dimension is rewritten as a new version, so a retried
    batch rewrites the same folders and inserts nothing twice.  Orders
    stored by earlier batches count as stored; a batch looks its own ids up in
    the buckets of stored ids that they fall into.
    """
    stored = stored_orders_view(spark, base_orders, root, before=batch_id)
    ids = StoredIds(spark, root, stored, live_batches(spark, root, before=batch_id))
    c = classify_once(spark, export_lines, ids.among, f"{root}/_staging/v={batch_id}")
    new_orders = inserted_orders(c, ids.last())
    paths = {
        "orders": store.write_version(new_orders, f"{root}/orders", batch_id),
        "lineage": store.write_version(raw_lineage(c), f"{root}/raw_lineage", batch_id),
        "rejects": store.write_version(rejected_lines(c), f"{root}/rejected_rows", batch_id),
    }
    appended = spark.read.parquet(paths["orders"])
    ids.add(appended, batch_id)
    old_customers = current_customers(spark, root, before=batch_id)
    if old_customers is None:
        customers = upsert_customers(stored.unionByName(appended.select(*ORDER_TABLE_COLUMNS)))
    else:
        customers = upsert_customers(appended, old_customers)
    paths["customers"] = store.write_version(customers, f"{root}/customers", batch_id)
    # the ledger is written last: readers see only batches with a ledger
    paths["ledger"] = store.write_version(ledger(c, errors=True), f"{root}/ledger", batch_id)
    return paths


def classify_once(spark: SparkSession, export_lines: DataFrame, stored_orders: DataFrame | Callable[[DataFrame], DataFrame], path: str) -> Classified:
    """Classify all lines and write each step below ``path``; the next step starts from the written copy.

    The wide lines are read once to detect platforms and once for their fields;
    all outputs are planned over small tables, and a lost executor never forces
    earlier steps to run again.  Running again replaces the same folders.
    """

    def written(step: DataFrame, name: str) -> DataFrame:
        step.write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    return classify(export_lines, stored_orders, written, lambda manifest: not manifest.where("copies").isEmpty())


def upload_report(ledger_rows: DataFrame, rejects: DataFrame) -> DataFrame:
    """Each ledger row with every rejected line of its file: row_number, reason and payload, blank cells as null.

    Files without rejected lines have one row, with these three null.
    """
    cells = F.transform_values("payload", lambda title, cell: F.when(cell != "", cell)).alias("payload")
    lines = rejects.select(*LINE_KEY, "reason", cells)
    return ledger_rows.join(lines, list(FILE_KEY), "left")


def read_appended(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All batches of an append-only table below ``root`` that have a ledger and were not cleared since."""
    found = live_batches(spark, root)
    if not found:
        return None
    return spark.read.parquet(*[store.version_path(f"{root}/{table}", v) for v in found])
