"""Structured Streaming jobs over arriving basket files."""

from tillroll.streaming.jobs import (
    SALES_LATENESS_DAYS,
    VersionedTable,
    basket_stream,
    daily_sales_days,
    published,
    session_table,
    start_basket_dedup,
    start_customer_scoring,
    start_daily_sales,
    start_order_upsert,
    start_sessions,
)

__all__ = [
    "SALES_LATENESS_DAYS",
    "VersionedTable",
    "basket_stream",
    "daily_sales_days",
    "published",
    "session_table",
    "start_basket_dedup",
    "start_customer_scoring",
    "start_daily_sales",
    "start_order_upsert",
    "start_sessions",
]
