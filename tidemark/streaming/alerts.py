"""Alerts on streams that depend on the order of events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.stream_jobs import fraud_alerts, transaction_before
from tidemark.streaming.carried import EventTimeBuffer, start_running


def start_fraud_alerts(
    txns: DataFrame, path: str, state_path: str, checkpoint: str, delay: int, trigger: dict | None = None, **limits: float
) -> StreamingQuery:
    """The alerts of :func:`tidemark.plans.stream_jobs.card_fraud_alerts` as a stream.

    Transactions wait until time is ``delay`` ms past them, so those that arrive late
    take their place. Later ones are written to ``{state_path}/late``. Stopped and
    started again, the stream gives each alert once.
    """
    buffer = EventTimeBuffer(f"{state_path}/buffer", f"{state_path}/late", "ts", delay)
    return start_running(
        txns.select("account_id", "txn_id", "ts", "amount"), [transaction_before()], ["ts", "txn_id"], ["account_id"], path, f"{state_path}/last",
        checkpoint, inclusive=False, buffer=buffer, finish=partial(fraud_alerts, **limits), trigger=trigger,
    )
