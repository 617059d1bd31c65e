"""Incremental ingestion of transaction files into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, current_timestamp, expr

from tallyloom import model
from tallyloom.functions.measures import sum_money
from tallyloom.functions.numbers import parse_money
from tallyloom.functions.text import is_quoted, normalize_text, unquote
from tallyloom.sources.deliveries import SourceExtract
from tallyloom.sources.files import Location
from tallyloom.sources.versioned import AppendTable
from tallyloom.streaming.feed import Feed

STREAMED_TRANSACTIONS = model.Table(
    "streamed_transactions", model.BRONZE_TRANSACTIONS.columns
)


class BronzeStream:
    """Ingests every record exactly once, preserving the raw text of malformed records."""

    def __init__(
        self, spark: SparkSession, source: SourceExtract, bronze_path: Location
    ):
        self.table = AppendTable(spark, bronze_path, STREAMED_TRANSACTIONS)
        self._feed = Feed(spark, source, f"{self.table.folder}/_checkpoint")

    def run(self) -> None:
        """Ingest all files that have not been processed yet."""
        self._feed.drain(self._store)

    def _store(self, records: DataFrame, batch_id: int) -> None:
        self.table.append(
            batch_id, records.withColumn("ingestion_timestamp", current_timestamp())
        )


def summarise_files(records: DataFrame) -> DataFrame:
    """Count total, malformed and schema-drifted records per file, and sum the parseable amounts."""
    amount = expr(parse_money(normalize_text(unquote("amount"))))
    return records.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if("malformed").alias("malformed_records"),
        count("merchant_subcategory").alias("with_subcategory"),
        count_if(expr(is_quoted("amount"))).alias("quoted_amounts"),
        sum_money(amount).alias("total_amount"),
    )
