"""Account reports: running balances, statements, cohorts and recurring payments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    row_number,
    trunc,
)

from tallyloom.functions.calendar import month_index, month_start
from tallyloom.functions.measures import (
    amount_for_types,
    money_in,
    sum_money,
    coalesce_amount,
    signed_amount,
)
from tallyloom.model import MONEY_TOTAL
from tallyloom.operators.ordered import look_back, sum_before
from tallyloom.operators.relational import lookup


def compute_running_balance(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each account's balance after every transaction, ending at its ``current_balance``.

    ``transactions`` is scanned several times and should be materialized.
    """
    order_cols = ["transaction_timestamp", "transaction_id"]
    entries = transactions.select(
        "account_id", *order_cols, signed_amount().alias("signed_amount")
    )
    opening_balances = (
        entries.groupBy("account_id")
        .agg(F.sum("signed_amount").alias("net"))
        .join(accounts, "account_id", "left")
        .select(
            "account_id",
            (coalesce_amount("current_balance") - col("net")).alias("opening"),
        )
    )
    running_aggs = {
        "entries": sum_before(lit(1)),
        "moved": sum_before(col("signed_amount")),
    }
    running_totals = look_back(entries, ["account_id"], order_cols, running_aggs)
    return lookup(running_totals, opening_balances, "account_id").selectExpr(
        "transaction_id",
        "account_id",
        "entries + 1 AS entry_no",
        "transaction_timestamp",
        "signed_amount",
        f"CAST(opening + moved + signed_amount AS {MONEY_TOTAL}) AS balance_after",
    )


def build_monthly_statements(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build a statement for every month from an account's first transaction to its last.

    Balances are derived backwards from ``current_balance`` using monthly totals, so each window
    partition has at most one row per month. Inactive months are then forward-filled.
    """
    monthly_totals = transactions.groupBy("account_id", month_start()).agg(
        count("*").alias("transaction_count"),
        sum_money(money_in()).alias("money_in"),
        sum_money(amount_for_types("DEBIT")).alias("debits"),
        sum_money(amount_for_types("FEE")).alias("fees"),
    )
    net_flow = expr("money_in - debits - fees")
    desc_window = Window.partitionBy("account_id").orderBy(desc("month_start"))
    opening_balance = coalesce_amount("current_balance") - F.sum(net_flow).over(
        desc_window
    )
    month_idx = month_index("month_start")
    months_covered = coalesce(lag(month_idx).over(desc_window) - month_idx, lit(1))
    balances = monthly_totals.join(accounts, "account_id", "left").select(
        *monthly_totals.columns,
        opening_balance.cast(MONEY_TOTAL).alias("opening"),
        (opening_balance + net_flow).cast(MONEY_TOTAL).alias("closing"),
        months_covered.alias("months_covered"),
    )
    return balances.selectExpr(
        "*", "explode(sequence(0, months_covered - 1)) AS later"
    ).selectExpr(
        "account_id",
        "add_months(month_start, later) AS month_start",
        "IF(later = 0, transaction_count, 0) AS transaction_count",
        "IF(later = 0, opening, closing) AS opening_balance",
        *(
            f"IF(later = 0, {column}, 0) AS {column}"
            for column in ("money_in", "debits", "fees")
        ),
        "closing AS closing_balance",
    )


def find_account_activity_issues(
    accounts: DataFrame, transactions: DataFrame, as_of: date, idle_days: int = 180
) -> DataFrame:
    """Find accounts that transact outside their recorded date range, or are active but dormant."""
    lifecycles = accounts.select(
        "account_id", "account_status", "open_date", "last_activity_date"
    )
    daily_counts = transactions.groupBy("account_id", "transaction_date").count()
    last_seen_date = coalesce("last_transaction_date", "open_date")
    is_active = col("account_status") == "ACTIVE"
    is_idle = last_seen_date < lit(as_of - timedelta(days=idle_days))
    return (
        lifecycles.join(daily_counts, "account_id", "left")
        .groupBy(*lifecycles.columns)
        .agg(
            F.max("transaction_date").alias("last_transaction_date"),
            expr("sum(IF(transaction_date < open_date, count, 0)) AS before_opening"),
            expr(
                "sum(IF(transaction_date > last_activity_date, count, 0)) after_last_activity"
            ),
        )
        .withColumn("idle_but_active", (is_active & is_idle).eqNullSafe(True))
        .filter("before_opening > 0 OR after_last_activity > 0 OR idle_but_active")
        .drop("open_date", "last_activity_date")
    )


def compute_cohort_activity(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count transacting accounts by opening-quarter cohort and quarters since opening."""
    account_cohorts = accounts.filter("open_date IS NOT NULL").select(
        "account_id", trunc("open_date", "quarter").alias("cohort_start")
    )
    cohort_sizes = account_cohorts.groupBy("cohort_start").agg(
        count("*").alias("cohort_accounts")
    )
    quarter = trunc("transaction_date", "quarter").alias("quarter")
    quarters_since = ((month_index("quarter") - month_index("cohort_start")) / 3).cast(
        "int"
    )
    return (
        transactions.select("account_id", quarter)
        .distinct()
        .join(account_cohorts, "account_id")
        .filter("quarter >= cohort_start")
        .groupBy("cohort_start", quarters_since.alias("quarters_since"))
        .agg(count("*").alias("active_accounts"))
        .join(cohort_sizes, "cohort_start")
        .select("cohort_start", "quarters_since", "cohort_accounts", "active_accounts")
        .withColumn("active_share", expr("active_accounts / cohort_accounts"))
    )


def find_recurring_payments(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of consecutive months with the same account, transaction type and amount."""
    series_keys = ["account_id", "transaction_type", "amount"]
    month_window = Window.partitionBy(*series_keys).orderBy("month_start")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    streak_id = month_index("month_start") - row_number().over(month_window)
    return (
        transactions.groupBy(*series_keys, month_start())
        .count()
        .withColumns({"run": streak_id, "months": count("*").over(full_window)})
        # Most series are too short to qualify. Drop them early to keep the hash aggregate small.
        .filter(col("months") >= min_months)
        .groupBy(*series_keys, "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("count").alias("payment_count"),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )
