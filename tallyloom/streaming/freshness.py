"""Freshness metrics: latency from event time to visibility in the serving tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyloom.functions.calendar import seconds_between
from tallyloom.operators.relational import create_literal_df, union_all
from tallyloom.streaming.job import StreamJob
from tallyloom.streaming.serving import CurrentBalances, RecentTransactions

TARGET_SECONDS = 300
TOLERATED_SECONDS = 600

_BUCKETS = (
    f"up_to_{TARGET_SECONDS}",
    f"up_to_{TOLERATED_SECONDS}",
    f"over_{TOLERATED_SECONDS}",
)


def bucket_by_freshness(subjects: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and max latency per subject and latency bucket, including empty buckets.

    Each input DataFrame must have two columns: event time, then write time.
    """
    latency = col("latency")
    bucket = (
        when(latency <= TARGET_SECONDS, _BUCKETS[0])
        .when(latency <= TOLERATED_SECONDS, _BUCKETS[1])
        .otherwise(_BUCKETS[2])
    )
    bucketed_latencies = union_all(
        df.select(
            lit(name).alias("subject"), seconds_between(*df.columns).alias("latency")
        )
        for name, df in subjects.items()
    ).withColumn("bucket", bucket)
    all_buckets = create_literal_df(
        bucketed_latencies.sparkSession,
        [(subject, bucket_name) for subject in subjects for bucket_name in _BUCKETS],
        {"subject": "string", "bucket": "string"},
    )
    return (
        bucketed_latencies.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("subject", "bucket")
        .agg(
            count(latency).alias("row_count"),
            F.max(latency).alias("max_latency_seconds"),
        )
    )


def freshness_on_arrival(job: StreamJob) -> DataFrame:
    """Return best-case freshness given the supplier delay, assuming zero processing time."""
    events = job.accepted.read()
    recent_transactions = job.read(RecentTransactions).join(
        events.select("transaction_id", "arrived_at"), "transaction_id"
    )
    last_arrivals = events.groupBy("account_id").agg(
        F.max("arrived_at").alias("arrived_at")
    )
    balances = job.read(CurrentBalances).join(last_arrivals, "account_id")
    return bucket_by_freshness(
        {
            "events": events.select("transaction_timestamp", "arrived_at"),
            "recent_transactions": recent_transactions.select(
                "transaction_timestamp", "arrived_at"
            ),
            "current_balances": balances.select(
                "last_transaction_timestamp", "arrived_at"
            ),
        }
    )


def measure_latency(
    job: StreamJob, landed_millis: Mapping[str, int] | None = None
) -> DataFrame:
    """Return end-to-end latency metrics for each serving table.

    An event's latency is the supplier delay (event time to file arrival) plus the processing time
    (file arrival to batch publication). For a replay, ``landed_millis`` gives the time each file
    landed during the replay, while the supplier delay comes from the archive.
    """
    spark = job.spark
    landing_times = create_literal_df(
        spark,
        (landed_millis or {}).items(),
        {"file_name": "string", "landed": "bigint"},
    )
    events = (
        job.accepted.read_with_batch()
        .join(landing_times, "file_name", "left")
        .selectExpr(
            "batch",
            "coalesce(landed, unix_millis(arrived_at)) AS landed",
            "(unix_millis(arrived_at) - unix_millis(transaction_timestamp)) / 1e3 AS supplier",
        )
    )

    def measure_view_latency(
        view_cls: type[CurrentBalances | RecentTransactions],
    ) -> DataFrame:
        publish_times = job.views[view_cls].publication_times().items()
        commits = create_literal_df(
            spark, publish_times, {"batch": "bigint", "committed": "bigint"}
        )
        latencies = events.join(commits, "batch").selectExpr(
            "supplier",
            "(committed - landed) / 1e3 AS processing",
            "supplier + processing AS total",
        )
        target = TARGET_SECONDS
        tolerated = TOLERATED_SECONDS
        return latencies.selectExpr(
            f"'{view_cls.table.name}' AS table_name",
            "count(*) AS events",
            f"count_if(total <= {target}) AS {_BUCKETS[0]}",
            f"count_if(total > {target} AND total <= {tolerated}) AS {_BUCKETS[1]}",
            f"count_if(total > {tolerated}) AS {_BUCKETS[2]}",
            f"count_if(supplier > {target}) AS late_on_arrival",
            f"count_if(supplier <= {target} AND total > {target}) AS late_through_processing",
            "percentile_approx(total, 0.5) AS median_latency_seconds",
            "percentile_approx(total, 0.95) AS p95_latency_seconds",
            "max(total) AS max_latency_seconds",
            "max(processing) AS max_processing_seconds",
            f"count_if(total > {target}) = 0 AS target_met",
        )

    return union_all(map(measure_view_latency, (CurrentBalances, RecentTransactions)))
