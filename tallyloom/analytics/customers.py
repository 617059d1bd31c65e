"""Customer reports. Transactions are always aggregated before being joined to customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, posexplode, when

from tallyloom.functions.calendar import month_start
from tallyloom.functions.measures import (
    amount_for_types,
    money_in,
    money_out,
    sum_money,
)
from tallyloom.functions.text import split_codes
from tallyloom.sources.scratch import materialize


def build_customer_summary(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per customer with holdings, inflows, outflows, recency and most used channel."""
    account_totals = accounts.groupBy(col("customer_ref").alias("customer_id")).agg(
        count("*").alias("account_count"),
        F.sum("current_balance").alias("total_balance"),
    )
    channel_totals = transactions.groupBy("customer_id", "channel").agg(
        count("*").alias("uses"),
        F.sum(money_in()).alias("money_in"),
        F.sum(money_out()).alias("money_out"),
        F.max("transaction_date").alias("last_date"),
    )
    activity = channel_totals.groupBy("customer_id").agg(
        F.sum("uses").alias("transaction_count"),
        sum_money("money_in").alias("money_in"),
        sum_money("money_out").alias("money_out"),
        F.max("last_date").alias("last_transaction_date"),
        datediff(lit(as_of), F.max("last_date")).alias("idle_days"),
        expr("min_by(channel, struct(-uses, channel)) AS main_channel"),
    )
    fill_cols = [
        "account_count",
        "total_balance",
        "transaction_count",
        "money_in",
        "money_out",
    ]
    return (
        customers.select("customer_id", "segment", "age_band")
        .join(account_totals, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .fillna(0, fill_cols)
    )


def compute_kyc_exposure(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute monthly transaction totals for each customer who is not KYC-verified."""
    unverified_customers = customers.filter("kyc_status IS DISTINCT FROM 'VERIFIED'")
    atm_withdrawal = when(col("channel") == "ATM", amount_for_types("DEBIT"))
    monthly_totals = transactions.groupBy("customer_id", month_start()).agg(
        count("*").alias("transaction_count"),
        sum_money(money_in()).alias("money_in"),
        sum_money(money_out()).alias("money_out"),
        sum_money(atm_withdrawal).alias("cash_out"),
        F.max("amount").alias("largest_amount"),
    )
    return monthly_totals.join(unverified_customers, "customer_id").select(
        "customer_id",
        "month_start",
        "kyc_status",
        "risk_score",
        *monthly_totals.columns[2:],
    )


def compute_credit_utilisation(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute credit utilisation by customer risk score and income band."""
    credit_accounts = accounts.filter(
        "account_type = 'CREDIT' AND credit_limit > 0 AND current_balance IS NOT NULL"
    ).selectExpr(
        "customer_ref AS customer_id",
        "credit_limit",
        "greatest(-current_balance, 0) AS drawn",
    )
    return (
        credit_accounts.join(customers, "customer_id")
        .groupBy("risk_score", "income_band")
        .agg(
            count("*").alias("account_count"),
            sum_money("credit_limit").alias("total_limit"),
            sum_money("drawn").alias("total_drawn"),
            expr("double(sum(drawn)) / double(sum(credit_limit)) AS utilisation"),
            expr("count_if(drawn > credit_limit) AS over_limit_count"),
        )
    )


def compute_product_pair_lift(customers: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift of each pair of products held together.

    Customers are pre-aggregated by distinct product set, so pairs are generated once per set.
    """
    itemsets = customers.groupBy(
        expr(split_codes("product_flags", "|")).alias("products")
    ).count()
    itemsets = materialize(itemsets.filter("size(products) > 0"), "product-sets")
    exploded = itemsets.select("*", posexplode("products").alias("at", "product"))
    product_counts = exploded.groupBy("product").agg(F.sum("count").alias("holders"))
    product_b_expr = "explode(slice(products, at + 2, size(products))) AS product_b"
    pair_counts = (
        exploded.selectExpr("product AS product_a", product_b_expr, "count")
        .groupBy("product_a", "product_b")
        .agg(F.sum("count").alias("customers_both"))
    )
    total_holders = itemsets.agg(F.sum("count")).scalar()
    lift = expr("customers_both / (double(customers_a) * customers_b)") * total_holders
    return (
        pair_counts.join(product_counts.toDF("product_a", "customers_a"), "product_a")
        .join(product_counts.toDF("product_b", "customers_b"), "product_b")
        .select(*pair_counts.columns, "customers_a", "customers_b", lift.alias("lift"))
    )
