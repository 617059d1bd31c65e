"""Volume, spending and data quality trends. Window functions run only on pre-aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    unix_date,
)

from tallyloom.functions.calendar import month_start
from tallyloom.functions.measures import sum_money
from tallyloom.model import MONEY_TOTAL
from tallyloom.operators.dedup import top_n
from tallyloom.operators.relational import share_of_total


def compute_daily_channel_trend(transactions: DataFrame) -> DataFrame:
    """Compute daily volume by channel, with a rolling 7-day amount and week-over-week count change."""
    window = Window.partitionBy("channel").orderBy("day_no")
    count_7d_ago = coalesce(
        F.sum("transaction_count").over(window.rangeBetween(-7, -7)), lit(0)
    )
    amount_7d = F.sum("total_amount").over(window.rangeBetween(-6, 0))
    daily_totals = transactions.groupBy("transaction_date", "channel").agg(
        count("*").alias("transaction_count"),
        count_distinct("account_id").alias("account_count"),
        sum_money("amount").alias("total_amount"),
    )
    return daily_totals.withColumn("day_no", unix_date("transaction_date")).select(
        *daily_totals.columns,
        amount_7d.cast(MONEY_TOTAL).alias("amount_7d"),
        (col("transaction_count") - count_7d_ago).alias("count_change_7d"),
    )


def build_spend_rollup(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Roll up debits by month, customer province and category. ``depth`` is the grouping level."""
    rollup_cols = ["month_start", "province", "merchant_category"]
    customer_spend = (
        transactions.filter("transaction_type = 'DEBIT'")
        .groupBy("customer_id", month_start(), "merchant_category")
        .agg(count("*").alias("debits"), F.sum("amount").alias("amount"))
    )
    return (
        customer_spend.join(
            customers.select("customer_id", "province"), "customer_id", "left"
        )
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("debits").alias("transaction_count"),
            sum_money("amount").alias("total_amount"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .select(
            "depth", *rollup_cols, "transaction_count", "total_amount", "customer_count"
        )
    )


def get_top_categories(
    customers: DataFrame, transactions: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` merchant categories by spend for each segment and age band."""
    group_cols = ["segment", "age_band"]
    category_totals = (
        transactions.filter(
            "transaction_type = 'DEBIT' AND merchant_category IS NOT NULL"
        )
        .groupBy("customer_id", "merchant_category")
        .agg(F.sum("amount").alias("amount"))
        .join(customers.select("customer_id", *group_cols), "customer_id")
        .groupBy(*group_cols, "merchant_category")
        .agg(sum_money("amount").alias("total_amount"))
        .withColumn(
            "group_total", F.sum("total_amount").over(Window.partitionBy(*group_cols))
        )
    )
    order_cols = [desc("total_amount"), "merchant_category"]
    return top_n(
        category_totals, group_cols, order_cols, n, rank="spend_rank"
    ).selectExpr(
        *group_cols,
        "spend_rank",
        "merchant_category",
        "total_amount",
        "try_divide(double(total_amount), double(group_total)) AS spend_share",
    )


def compute_monthly_flag_rates(fact: DataFrame) -> DataFrame:
    """Compute the rate of each data quality flag by month and channel. A null flag means clean."""
    return (
        fact.groupBy(month_start(), "channel", "dq_flag")
        .agg(
            count("*").alias("record_count"), sum_money("amount").alias("total_amount")
        )
        .withColumn(
            "pct_of_group", share_of_total("record_count", "month_start", "channel")
        )
    )
