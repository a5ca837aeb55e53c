"""Structured Streaming versions of the intake monitor, header dedupe, hourly
stock totals and continuous settlement.

All jobs read the raw tables as file streams, keep their state in Spark's
checkpointed state store, and write through idempotent sinks keyed by batch
id, so a job stopped at any point restarts from its checkpoint without
counting a row twice.
"""

from caskledger.streaming.jobs import (stream_daily_sales, stream_dedupe_invoices,
                                       stream_invoice_intake, stream_settle_invoices,
                                       stream_stock_hourly)

__all__ = ["stream_daily_sales", "stream_dedupe_invoices", "stream_invoice_intake",
           "stream_settle_invoices", "stream_stock_hourly"]
