"""Shop order exports: platform detection, normalisation and validation.

Export files land as one row per data line: ``file_name, uploaded_at,
uploaded_by, expected_platform, file_sha256, row_number, cells`` where
``cells`` maps every header of the file to the raw cell text.  A file is
identified by (file_name, uploaded_at); the platform is known only from its
headers.  Everything here is column expressions over those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import order_date, parse_decimal, parse_double, strip_all, tidy

FILE_KEY = ("file_name", "uploaded_at")
LINE_KEY = ("file_name", "uploaded_at", "row_number")

# Headers that identify a platform; the first rule whose headers are all
# present wins.
PLATFORM_RULES = (
    ("youzan", ("买家付款时间", "收货人手机号/提货人手机号")),
    ("jd", ("京东价", "客户地址")),
    ("tmall", ("订单编号", "收货地址")),
)

# Source headers of each unified column, per platform.
YOUZAN = {
    "order_id": "订单号",
    "order_date": "买家付款时间",
    "sku": "全部商品名称",
    "quantity": "商品种类数",
    "price": "订单实付金额",
    "receiver": "收货人/提货人",
    "receiver_phone": "收货人手机号/提货人手机号",
    "full_address": "详细收货地址/提货地址",
    "province": "收货人省份",
    "area": "收货人地区",
    "buyer_nick": "买家昵称",
    "coupon_name": "优惠券码名称",
    "distributor": "分销员",
}
JD = {
    "order_id": "订单号",
    "order_date": "下单时间",
    "sku": "商品名称",
    "quantity": "订购数量",
    "price": "订单金额",
    "receiver": "客户姓名",
    "receiver_phone": "联系电话",
    "full_address": "客户地址",
}
TMALL = {
    "order_id": "订单编号",
    "order_date": "订单创建时间",
    "sku": "商品标题",
    "price": "总金额",
    "address": "收货地址",
}

# Separator that joins the item names of a multi-line JD order.
JD_SKU_SEPARATOR = "、"
# Separator that joins the parts of a parsed Tmall address.
TMALL_ADDRESS_SEPARATOR = "，"

ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "customer_key",
    "sku",
    "quantity",
    "price",
    "receiver",
    "receiver_phone",
    "province",
    "area",
    "full_address",
    "buyer_nick",
    "coupon_name",
    "distributor",
)
CANDIDATE_COLUMNS = ("file_name", "uploaded_at", "row_number", "line_count", "platform", *ORDER_COLUMNS)


def detect_platforms(lines: DataFrame) -> DataFrame:
    """One row per landed file: detected platform, content hash, status, line count.

    ``failed`` when no rule matches, or when a stated platform differs from
    the detected one; ``error`` says which.  ``copies`` tells whether any line landed more than once.  Lines may carry an ``error`` of
    their file's decoding, which makes it ``unreadable``.  Re-uploads of the same content are separate files
    with the same ``file_sha256``.
    """
    flags = {h: F.max(F.map_contains_key("cells", h)).alias(h) for _, hs in PLATFORM_RULES for h in hs}
    damaged = F.max(F.col("error").isNotNull()) if "error" in lines.columns else F.lit(False)
    per_file = lines.groupBy(*FILE_KEY).agg(
        damaged.alias("_damaged"),
        F.min("file_sha256").alias("file_sha256"),
        F.min("expected_platform").alias("expected_platform"),
        F.countDistinct("row_number").alias("line_count"),
        F.count("row_number").alias("_rows"),
        *flags.values(),
    )
    platform = F.lit(None).cast("string")
    for name, headers in reversed(PLATFORM_RULES):
        cond = F.lit(True)
        for h in headers:
            cond = cond & F.col(f"`{h}`")
        platform = F.when(cond, F.lit(name)).otherwise(platform)
    detected = per_file.withColumn("platform", platform)
    error = (
        F.when(F.col("_damaged"), "unreadable")
        .when(F.col("platform").isNull(), "unknown_platform")
        .when(F.col("expected_platform") != F.col("platform"), "wrong_platform")
    )
    return detected.select(
        *FILE_KEY,
        "file_sha256",
        "expected_platform",
        "platform",
        F.when(error.isNotNull(), "failed").otherwise("ok").alias("status"),
        "line_count",
        error.alias("error"),
        (F.col("_rows") > F.col("line_count")).alias("copies"),
    )


def _int(c: Column) -> Column:
    v = parse_double(c)
    return F.when(F.abs(v) < F.lit(2147483648.0), v.cast("int"))


def _by_platform(**exprs: Column) -> Column:
    """One expression choosing the platform's own source field."""
    out = None
    for platform, expr in exprs.items():
        cond = F.col("platform") == platform
        out = F.when(cond, expr) if out is None else out.when(cond, expr)
    return out


def jd_group_key() -> Column:
    """Lines of one JD order share (file, upload, order id); id-less lines stand alone."""
    return F.coalesce(F.concat(F.lit("="), F.col("order_id")), F.concat(F.lit("#"), F.col("row_number").cast("string")))


def detected_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of files the manifest marks ok, with their platform.

    The manifest has one row per file; adaptive execution broadcasts it.
    """
    ok = manifest.filter(F.col("status") == "ok").select(*FILE_KEY, "platform")
    # Rows without a number hold a decoded file's headers only.
    return lines.where(F.col("row_number").isNotNull()).join(ok, list(FILE_KEY))


HEADERS = {"youzan": YOUZAN, "jd": JD, "tmall": TMALL}
# Every source field of any platform, in the order that order_lines picks them.
_FIELDS = tuple(dict.fromkeys(field for headers in HEADERS.values() for field in headers))


def order_lines(detected: DataFrame, copies: bool = True) -> DataFrame:
    """Every source line of an ok file as narrow, typed order fields.

    Each field's cell is looked up by its platform's header and cleaned once,
    in one short expression over all fields; the wide ``cells`` map is dropped
    here.  With ``copies``, exact copies of a line are removed on this narrow
    form; without, no file may hold any.
    """
    titles = _by_platform(
        **{p: F.array(*[F.lit(headers.get(field)).cast("string") for field in _FIELDS]) for p, headers in HEADERS.items()}
    )
    cells = F.transform(titles, lambda title: F.col("cells")[title])
    picked = detected.select(*LINE_KEY, "platform", F.transform(cells, tidy).alias("_fields"))
    text = {field: F.get("_fields", F.lit(i)) for i, field in enumerate(_FIELDS)}
    tm_parts = F.filter(F.transform(F.split(text["address"], "[，,]"), strip_all), lambda p: p != "")
    with_parts = picked.withColumn("_parts", F.when(F.col("platform") == "tmall", tm_parts))
    parts = F.col("_parts")
    usable = F.size(parts) >= 3
    tm_receiver = F.when(usable, F.get(parts, 0))
    phones = F.transform(F.slice(parts, 2, 1), lambda p: F.regexp_replace(p, "^86-?", ""))
    tm_phone = F.when(usable, F.get(F.transform(phones, tidy), F.lit(0)))
    tm_rest = F.when(usable, F.array_join(F.slice(parts, 3, F.size(parts)), TMALL_ADDRESS_SEPARATOR))
    tmall = F.col("platform") == "tmall"
    address = F.when(tmall, tm_rest).otherwise(text["full_address"])
    fields = with_parts.select(
        *LINE_KEY,
        "platform",
        text["order_id"].alias("order_id"),
        order_date(text["order_date"]).alias("order_date"),
        text["order_date"].isNotNull().alias("has_date"),
        F.when(F.col("platform") == "youzan", text["receiver_phone"]).otherwise(address).alias("customer_key"),
        text["sku"].alias("sku"),
        _int(text["quantity"]).alias("quantity"),
        parse_decimal(text["price"]).alias("price"),
        text["price"].isNotNull().alias("has_price"),
        F.when(tmall, tm_receiver).otherwise(text["receiver"]).alias("receiver"),
        F.when(tmall, tm_phone).otherwise(text["receiver_phone"]).alias("receiver_phone"),
        *[text[c].alias(c) for c in ("province", "area")],
        address.alias("full_address"),
        *[text[c].alias(c) for c in ("buyer_nick", "coupon_name", "distributor")],
    )
    group_key = F.when(F.col("platform") == "jd", jd_group_key()).otherwise(F.col("row_number").cast("string"))
    lines = fields.withColumn("group_key", group_key)
    return lines.dropDuplicates(list(LINE_KEY)) if copies else lines


def _first(c: str, given: Column | None = None) -> Column:
    """The value of the group's first line that has one, or that is ``given``."""
    given = F.col(c).isNotNull() if given is None else given
    return F.min_by(c, F.when(given, F.col("row_number"))).alias(c)


def _typed(df: DataFrame) -> DataFrame:
    return df.select(
        *LINE_KEY,
        F.col("line_count").cast("int").alias("line_count"),
        "platform",
        "order_id",
        "order_date",
        "customer_key",
        "sku",
        F.col("quantity").try_cast("int").alias("quantity"),
        "price",
        "receiver",
        "receiver_phone",
        "province",
        "area",
        "full_address",
        "buyer_nick",
        "coupon_name",
        "distributor",
        "group_key",
    )


def normalize_orders(lines: DataFrame) -> DataFrame:
    """Unified order candidates: one per Youzan or Tmall line, one per JD order group.

    ``lines`` is the output of :func:`order_lines`.  JD lines of one order
    collapse: item names joined by 、 in line order, quantities summed (bad
    ones count 0), every other field the first non-null in line order.
    Keeps ``group_key``, which ties every source line to its candidate.
    """
    single = lines.filter(F.col("platform") != "jd").withColumn("line_count", F.lit(1))
    jd = (
        lines.filter(F.col("platform") == "jd")
        .groupBy(*FILE_KEY, "group_key")
        .agg(
            F.min("row_number").alias("row_number"),
            F.count(F.lit(1)).alias("line_count"),
            # item names of one order, bounded by its line count
            F.array_sort(F.collect_list(F.when(F.col("sku").isNotNull(), F.struct("row_number", "sku")))).alias("_skus"),
            F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("quantity"),
            # a date or amount that cannot be read still counts as the order's first
            _first("order_date", F.col("has_date")),
            _first("price", F.col("has_price")),
            *[_first(c) for c in ("order_id", "receiver", "receiver_phone", "full_address")],
        )
        .withColumn("sku", F.when(F.size("_skus") > 0, F.array_join(F.transform("_skus", lambda x: x["sku"]), JD_SKU_SEPARATOR)))
        .withColumn("customer_key", F.col("full_address"))
        .withColumn("platform", F.lit("jd"))
        .select(
            *LINE_KEY,
            "line_count",
            "platform",
            "order_id",
            "order_date",
            "customer_key",
            "sku",
            "quantity",
            "price",
            "receiver",
            "receiver_phone",
            *[F.lit(None).cast("string").alias(c) for c in ("province", "area")],
            "full_address",
            *[F.lit(None).cast("string").alias(c) for c in ("buyer_nick", "coupon_name", "distributor")],
            "group_key",
        )
    )
    return _typed(single).unionByName(_typed(jd))


REQUIRED = ("order_id", "customer_key", "order_date")


def rejection_reason() -> Column:
    """Why a candidate is rejected, or NULL when it is valid.

    Missing required fields come first, in a fixed order; then a negative
    price.  Zero and NULL prices pass.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]))
    return F.when(
        F.size(missing) > 0,
        F.concat(F.lit("Missing or invalid required field(s): "), F.array_join(missing, ", ")),
    ).when(
        F.col("price") < 0,
        F.concat(F.lit("Negative price ("), F.col("price").cast("string"), F.lit(")")),
    )


def validate_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates with ``reason`` and ``valid``."""
    return candidates.withColumn("reason", rejection_reason()).withColumn("valid", F.col("reason").isNull())


def line_verdicts(lines: DataFrame, validated: DataFrame, *more: str) -> DataFrame:
    """Every source line with its candidate's verdict, order id and ``more`` columns.

    Youzan and Tmall candidates are lines already; JD lines get the verdict
    of their order group through an equi-join on the group key.
    """
    verdict = ["platform", "order_id", "valid", "reason", *more]
    cols = [*LINE_KEY, *verdict, "group_key"]
    single = validated.filter(F.col("platform") != "jd").select(*cols)
    jd_lines = lines.filter(F.col("platform") == "jd").select(*LINE_KEY, "group_key")
    jd_verdicts = validated.filter(F.col("platform") == "jd").select(*FILE_KEY, "group_key", *verdict)
    jd = jd_lines.join(jd_verdicts, [*FILE_KEY, "group_key"]).select(*cols)
    return single.unionByName(jd)
