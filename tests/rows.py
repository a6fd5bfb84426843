"""Builders for small hand-made tables used by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

ORDER_SCHEMA = (
    "id bigint, order_id string, order_date date, customer_key string, platform string, sku string, "
    "quantity int, price decimal(12,2), receiver string, receiver_phone string, province string, area string, "
    "full_address string, buyer_nick string, coupon_name string, distributor string"
)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def orders(spark, rows):
    """Orders from dicts; missing fields are NULL and ids follow list order."""
    out = []
    for i, r in enumerate(rows, start=1):
        price = r.get("price")
        out.append(
            (
                r.get("id", i),
                r.get("order_id", f"o{i}"),
                d(r["order_date"]) if isinstance(r.get("order_date"), str) else r.get("order_date"),
                r.get("customer_key"),
                r.get("platform", "youzan"),
                r.get("sku"),
                r.get("quantity"),
                Decimal(str(price)) if price is not None else None,
                r.get("receiver"),
                r.get("receiver_phone"),
                r.get("province"),
                r.get("area"),
                r.get("full_address"),
                r.get("buyer_nick"),
                r.get("coupon_name"),
                r.get("distributor"),
            )
        )
    return spark.createDataFrame(out, ORDER_SCHEMA)
