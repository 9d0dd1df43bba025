"""Streaming request scoring and monitoring.

Requests are deduplicated no matter how late a duplicate arrives, so no watermark is used and the
state keeps one ID per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from loanlens.functions.dates import utc_hour
from loanlens.jobs.scoring import REJECTED, SCORES, load_current_model, score_requests
from loanlens.modeling.requests import check_request_domain, validate_requests
from loanlens.sources.scratch import materialize
from loanlens.sources.store import Store, Transaction
from loanlens.streaming.sink import write_to_store

LIVE_SCORES = "live_scores"
LIVE_REJECTED = "live_rejected_requests"
HOURLY_REQUESTS = "hourly_requests"


def score_stream(
    store: Store, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each new request to ``live_scores`` or ``live_rejected_requests``.

    The current model is loaded once, when the stream starts.
    """
    model = load_current_model(store)

    def score_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        results = score_requests(model, materialize(batch_df))
        transaction.append(LIVE_SCORES, results[SCORES])
        transaction.append(LIVE_REJECTED, results[REJECTED])

    return write_to_store(
        validate_requests(requests), store, "scores", score_batch, interval=interval
    )


def monitor_requests(
    store: Store, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_requests``: volume and data quality metrics per UTC hour and channel."""
    is_valid = col("is_valid")
    hourly_df = (
        check_request_domain(validate_requests(requests))
        .groupBy(utc_hour(col("sent_at")).alias("hour_start"), "channel")
        .agg(
            count("*").alias("n_requests"),
            count_if(~is_valid).alias("n_invalid"),
            count_if(is_valid & (col("n_warnings") > 0)).alias("n_warned"),
            F.max(when(is_valid, col("principal_amount"))).alias("max_amount"),
        )
    )

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(HOURLY_REQUESTS, batch_df, ["hour_start", "channel"])

    return write_to_store(
        hourly_df, store, HOURLY_REQUESTS, upsert_batch, "update", interval
    )
