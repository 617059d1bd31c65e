"""Business, risk and monitoring reports over the cleaned extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.analytics import accounts, customers, estimates, fraud, network, trends
from tallyloom.plans.entities import TRANSACTIONS
from tallyloom.queries.archive import Archive

_TIMELINE_COLUMNS = ("account_id", "transaction_timestamp", "transaction_id")
_LEDGER_COLUMNS = (*_TIMELINE_COLUMNS, "transaction_type", "amount")


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer with holdings, inflows, outflows, recency and primary channel."""
    archive = Archive(spark, folder)
    return customers.build_customer_summary(
        archive.banded_customers,
        archive.accounts,
        archive.transactions,
        archive.settings.run_date,
    )


def kyc_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly transaction amounts for each customer who has not passed KYC."""
    archive = Archive(spark, folder)
    return customers.compute_kyc_exposure(archive.customers, archive.transactions)


def credit_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute credit utilisation (drawn versus approved) by risk score and income band."""
    archive = Archive(spark, folder)
    return customers.compute_credit_utilisation(
        archive.customer_lookup, archive.accounts
    )


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lift for each pair of products held by the same customer."""
    return customers.compute_product_pair_lift(Archive(spark, folder).customers)


def account_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's running balance after every transaction."""
    archive = Archive(spark, folder)
    return accounts.compute_running_balance(
        archive.accounts, archive.store_columns(*_LEDGER_COLUMNS)
    )


def account_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Build monthly statements with opening balance, inflows, debits, fees and closing balance."""
    archive = Archive(spark, folder)
    return accounts.build_monthly_statements(archive.accounts, archive.transactions)


def account_activity_review(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts whose source record is inconsistent with their transactions."""
    archive = Archive(spark, folder)
    as_of = archive.settings.run_date
    return accounts.find_account_activity_issues(
        archive.accounts, archive.transactions, as_of
    )


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accounts that remain active in each opening-quarter cohort."""
    archive = Archive(spark, folder)
    return accounts.compute_cohort_activity(archive.accounts, archive.transactions)


def recurring_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments that recur with the same amount for at least three months."""
    return accounts.find_recurring_payments(Archive(spark, folder).transactions)


def daily_channel_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily volume per channel with the trailing week."""
    return trends.compute_daily_channel_trend(Archive(spark, folder).transactions)


def spend_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up spend by month, province and category, with subtotals and a grand total."""
    archive = Archive(spark, folder)
    return trends.build_spend_rollup(archive.customers, archive.transactions)


def top_categories_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three categories by spend for each segment and age band."""
    archive = Archive(spark, folder)
    return trends.get_top_categories(archive.banded_customers, archive.transactions)


def flag_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate of each data quality flag by month and channel."""
    return trends.compute_monthly_flag_rates(Archive(spark, folder).transactions)


def reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each reversal to its most likely original debit."""
    return fraud.match_reversals(Archive(spark, folder).store_columns(*_LEDGER_COLUMNS))


def retry_double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find retried transactions whose original attempt also succeeded."""
    return fraud.find_double_charges(
        Archive(spark, folder).store_columns(*_LEDGER_COLUMNS, "retry_flag")
    )


def debit_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's peak spend within a 24-hour window."""
    return fraud.compute_debit_velocity(Archive(spark, folder).transactions)


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Detect consecutive in-person transactions that are too far apart for the elapsed time."""
    df = Archive(spark, folder).store_columns(
        *_TIMELINE_COLUMNS, "channel", "latitude", "longitude"
    )
    return fraud.detect_impossible_travel(df)


def linked_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of customers linked by shared devices or mobile numbers."""
    archive = Archive(spark, folder)
    shared_ids = network.shared_identifiers(archive.accounts, archive.transactions)
    return network.find_customer_components(archive.customers, shared_ids)


def failed_kyc_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's shortest-path distance to a customer who failed KYC."""
    archive = Archive(spark, folder)
    shared_ids = network.shared_identifiers(archive.accounts, archive.transactions)
    return network.compute_failed_kyc_distance(archive.customers, shared_ids)


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customer and device counts by month and channel."""
    return estimates.active_customers(Archive(spark, folder).transactions)


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts by transaction type and category."""
    columns = ("transaction_type", "merchant_category", "amount")
    amounts = Archive(spark, folder).store_columns(*columns)
    return estimates.estimate_amount_percentiles(amounts)


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter accounts with at least 0.1% of the raw transactions."""
    return estimates.find_heavy_hitters(
        Archive(spark, folder).conformed(TRANSACTIONS), "account_id"
    )


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a stratified sample of loaded transactions with both raw and cleaned values."""
    archive = Archive(spark, folder)
    loaded = archive.store_columns(
        "transaction_id",
        "transaction_type",
        "dq_flag",
        "transaction_date",
        "amount",
        "line_no",
    )
    return estimates.draw_audit_sample(loaded, archive.records(TRANSACTIONS))
