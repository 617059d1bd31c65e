"""Tests comparing reports and monitors with hand-computed results on small synthetic inputs."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyloom.plans.run import build_stream_job
from tallyloom.queries import reports
from tallyloom.queries.archive import Archive
from tallyloom.queries.streams import prepare_replay
from tallyloom.streaming import monitors
from tests.support import account, to_multiset, customer, transaction, write_archive

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))


def make_transaction(
    name, occurred_at="01-10", amount=10, kind="DEBIT", account_id="A1", **overrides
) -> dict:
    """Build a 2025 transaction, defaulting to noon if ``occurred_at`` has no time component."""
    day, _, time = occurred_at.partition(" ")
    fields = {"transaction_date": f"2025-{day}", "transaction_time": time or "12:00:00"}
    fields |= {"amount": str(amount), "transaction_type": kind}
    return transaction(name, account_id, **fields | overrides)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a report and compares its output with the expected rows.

    By default, customer C1 owns account A1 with a balance of 100.00.
    """

    def assert_report_matches(
        report, transactions, expected, customers=None, accounts=None
    ):
        folder = write_archive(
            tmp_path,
            raw_customers=customers or [customer()],
            raw_accounts=accounts or [account()],
            raw_transactions=transactions,
        )
        assert to_multiset(report(spark, folder)) == to_multiset(expected)

    return assert_report_matches


def test_customer_summary_counts_each_account_once_and_keeps_inactive_customers(check):
    check(
        reports.customer_summary,
        [
            make_transaction("a", "12-30", 7, "FEE"),
            make_transaction("b", "01-01", 5, "REVERSAL", channel="APP"),
        ],
        [
            ("C1", "MASS", "26-35", 2, 100, 2, 5, 7, date(2025, 12, 30), 2, "APP"),
            ("C2", None, None, 0, 0, 0, 0, 0, None, None, None),
        ],
        customers=[customer(), customer("C2", segment=None, dob="2015-01-01")],
        accounts=[account(), account("A2", current_balance=None)],
    )


def test_kyc_exposure_treats_null_status_as_unverified(check):
    atm_fields = {"channel": "ATM"}
    check(
        reports.kyc_exposure,
        [
            make_transaction("a", "01-31 23:59:59", 30, **atm_fields),
            make_transaction("b", "01-01", 2, "FEE", **atm_fields),
            make_transaction("c", "02-01 00:00:00", 40, "CREDIT"),
            make_transaction("verified", account_id="A2"),
        ],
        [("C1", JAN, None, 3, 2, 0, 32, 30, 30), ("C1", FEB, None, 3, 1, 40, 0, 0, 40)],
        customers=[customer(kyc_status=None), customer("C2")],
        accounts=[account(), account("A2", "C2")],
    )


def test_balance_exactly_at_credit_limit_is_not_over_limit(check):
    limits_and_balances = [
        ("100", "-100"),
        ("100", "-150"),
        ("300", "20"),
        ("0", "-5"),
        ("100", None),
    ]
    accounts = [
        account(
            f"A{n}", account_type="CREDIT", credit_limit=limit, current_balance=balance
        )
        for n, (limit, balance) in enumerate(limits_and_balances)
    ]
    expected = [(3, None, 3, 500, 250, 0.5, 1)]
    check(
        reports.credit_utilisation, [], expected, [customer(income_band=None)], accounts
    )


def test_product_pairs_ignore_order_case_duplicates_and_customers_without_products(
    check,
):
    product_flags = ["sa| CA |SA", "CA|SA", "SA||", "HL", None, "|"]
    customers = [
        customer(f"C{n}", product_flags=flags) for n, flags in enumerate(product_flags)
    ]
    check(reports.product_pairs, [], [("CA", "SA", 2, 2, 3, 4 / 3)], customers)


def test_running_balance_ends_at_current_balance_and_breaks_ties_by_id(check):
    noon = datetime(2025, 1, 10, 12)
    check(
        reports.account_running_balance,
        [
            make_transaction("b", amount=150, kind="CREDIT"),
            make_transaction("a", amount=20),
            make_transaction("c", amount=1, kind="FEE"),
        ],
        [
            ("a", "A1", 1, noon, -20, -49),
            ("b", "A1", 2, noon, 150, 101),
            ("c", "A1", 3, noon, -1, 100),
        ],
    )


def test_monthly_statement_carries_balance_forward_through_inactive_months(check):
    check(
        reports.account_monthly_statement,
        [
            make_transaction("a", "01-31", 50, "CREDIT"),
            make_transaction("b", "03-01", 20),
            make_transaction("c", "03-31", 5, "FEE"),
        ],
        [
            ("A1", JAN, 1, 75, 50, 0, 0, 125),
            ("A1", FEB, 0, 125, 0, 0, 0, 125),
            ("A1", MAR, 2, 125, 0, 20, 5, 100),
        ],
    )


def test_account_is_inactive_only_after_more_than_180_days(check):
    short_lived_account = account(
        "brief", open_date="2025-08-01", last_activity_date="2025-08-02"
    )
    days = ["07-31", "08-01", "08-02", "08-03"]
    check(
        reports.account_activity_review,
        [
            make_transaction("180 days", "07-05"),
            make_transaction("181 days", "07-04", account_id="A2"),
            *(make_transaction(day, day, account_id="brief") for day in days),
        ],
        [
            ("A2", "ACTIVE", date(2025, 7, 4), 0, 0, True),
            ("brief", "ACTIVE", date(2025, 8, 3), 1, 1, False),
        ],
        accounts=[
            account(),
            account("A2"),
            short_lived_account,
            account("undated", open_date=None),
        ],
    )


def test_cohorts_count_inactive_accounts_and_exclude_quarters_before_opening(check):
    check(
        reports.cohort_activity,
        [
            make_transaction("early", "03-31"),
            make_transaction("a", "04-01"),
            make_transaction("b", "06-30"),
            make_transaction("c", "10-01"),
        ],
        [(APR, 0, 2, 1, 0.5), (APR, 2, 2, 1, 0.5)],
        accounts=[
            account(open_date="2025-06-30"),
            account("A2", open_date="2025-04-01"),
        ],
    )


def test_missed_month_ends_recurring_payment_streak(check):
    days = ["01-31", "02-01", "02-28", "03-15", "05-01", "06-01"]
    payments = [
        *(make_transaction(day, day) for day in days),
        make_transaction("other amount", "04-01", 11),
    ]
    check(reports.recurring_payments, payments, [("A1", "DEBIT", 10, JAN, MAR, 3, 4)])


def test_daily_trend_window_uses_calendar_days_not_rows(check):
    check(
        reports.daily_channel_trend,
        [
            make_transaction("a", "01-01", 1),
            make_transaction("b", "01-01", 2),
            make_transaction("c", "01-07", 4),
            make_transaction("d", "01-08", 8),
        ],
        [
            (JAN, "POS", 2, 1, 3, 3, 2),
            (date(2025, 1, 7), "POS", 1, 1, 4, 7, 1),
            (date(2025, 1, 8), "POS", 1, 1, 8, 12, -1),
        ],
    )


def test_spend_rollup_distinguishes_null_groups_from_subtotals(check):
    check(
        reports.spend_rollup,
        [
            make_transaction("a", amount=1),
            make_transaction("b", amount=2, merchant_category=None),
            make_transaction("c", kind="FEE"),
        ],
        [
            (3, JAN, None, "GROCERY", 1, 1, 1),
            (3, JAN, None, None, 1, 2, 1),
            (2, JAN, None, None, 2, 3, 1),
            (1, JAN, None, None, 2, 3, 1),
            (0, None, None, None, 2, 3, 1),
        ],
        customers=[customer(province=None)],
    )


def test_top_categories_break_ties_by_name_and_report_share_of_all_categorised_spend(
    check,
):
    spend_by_category = {"D": 40, "C": 20, "B": 20, "A": 20, None: 500}
    check(
        reports.top_categories_by_group,
        [
            make_transaction(str(category), amount=amount, merchant_category=category)
            for category, amount in spend_by_category.items()
        ],
        [
            (None, "26-35", 1, "D", 40, 0.4),
            (None, "26-35", 2, "A", 20, 0.2),
            (None, "26-35", 3, "B", 20, 0.2),
        ],
        customers=[customer(segment=None)],
    )


def test_flag_rates_include_clean_rows_and_exclude_quarantined_rows(check):
    rows = [
        make_transaction("a"),
        make_transaction("b"),
        make_transaction("c"),
        make_transaction("d", currency="R"),
        make_transaction("e", currency="USD"),
    ]
    expected = [
        (JAN, "POS", None, 3, 30, 75),
        (JAN, "POS", "CURRENCY_VARIANT", 1, 10, 25),
    ]
    check(reports.flag_rate_by_month, rows, expected)


def test_reversal_matching_uses_inclusive_30_day_lookback(check):
    reversal_times = {
        "at once": "01-01",
        "soon": "01-02",
        "just": "01-31",
        "late": "01-31 12:00:01",
    }
    reversals = [
        make_transaction(name, occurred_at, kind="REVERSAL")
        for name, occurred_at in reversal_times.items()
    ]
    check(
        reports.reversal_matching,
        [make_transaction("d1", "01-01"), make_transaction("d2", "01-01"), *reversals],
        [
            ("at once", "A1", 10, None, None, None),
            ("soon", "A1", 10, "d2", 86_400, 2),
            ("just", "A1", 10, "d2", 2_592_000, 2),
            ("late", "A1", 10, None, None, None),
        ],
    )


def test_retry_matching_uses_inclusive_300_second_lookback(check):
    retry_times = {"r1": "12:05:00", "r2": "12:05:01", "r3": "12:10:02"}
    retries = [
        make_transaction(name, f"01-10 {time}", metadata={"retry_flag": True})
        for name, time in retry_times.items()
    ]
    expected = [
        ("r1", "first", "A1", "DEBIT", 10, 300),
        ("r2", "r1", "A1", "DEBIT", 10, 1),
    ]
    check(reports.retry_double_charges, [make_transaction("first"), *retries], expected)


def test_velocity_window_excludes_debit_exactly_24_hours_earlier(check):
    check(
        reports.debit_velocity,
        [
            make_transaction("a", "01-01", 50),
            make_transaction("b", "01-02", 50),
            make_transaction("c", "01-01", 50, account_id="A2"),
            make_transaction("d", "01-02 11:59:59", 1, account_id="A2"),
        ],
        [
            ("A1", 2, 1, 50, datetime(2025, 1, 1, 12)),
            ("A2", 2, 2, 51, datetime(2025, 1, 2, 11, 59, 59)),
        ],
        accounts=[account(), account("A2")],
    )


def test_impossible_travel_compares_only_consecutive_in_person_payments(check):
    def make_payment(
        name: str, time: str, coordinates: str, channel: str = "POS"
    ) -> dict:
        return make_transaction(
            name,
            f"01-10 {time}",
            channel=channel,
            location={"coordinates": coordinates},
        )

    # Nine degrees of longitude at the equator span pi * 6371 km / 20.
    check(
        reports.impossible_travel,
        [
            make_payment("start", "10:00:00", "0,0"),
            make_payment("online", "10:10:00", "50,50", "APP"),
            make_payment("nowhere", "10:20:00", "91,0"),
            make_payment("too fast", "11:00:00", "0,9"),
            make_payment("by plane", "13:00:00", "0,0"),
        ],
        [("too fast", "start", "A1", 1000.75434, 3600)],
    )


@pytest.fixture(scope="module")
def monitored(spark, tmp_path_factory):
    """Return the monitor job after replaying two files for account A1 (opening balance 100.00)."""
    events_by_file = {
        "1": [
            make_transaction("to zero", "01-10 10:00:00", 100),
            make_transaction("below", "01-10 10:05:00", 1, channel=None),
            make_transaction("further", "01-10 10:15:00", 4),
            make_transaction("recovers", "01-10 10:20:01", 25, "CREDIT"),
        ],
        "2": [
            make_transaction("bridge", "01-10 10:10:00", 30),
            make_transaction("earlier", "01-10 09:59:00", 2, "FEE"),
            make_transaction(" below ", "01-10 10:06:00", 900),
        ],
    }
    events = [
        row | {"file_name": name}
        for name, rows in events_by_file.items()
        for row in rows
    ]
    folder = write_archive(
        tmp_path_factory.mktemp("monitored"),
        raw_customers=[customer()],
        raw_accounts=[account()],
        stream_events=events,
    )
    archive = Archive(spark, folder)
    options = {"velocity_count": 2, "velocity_amount": 100, "max_files_per_batch": 1}
    prepare_replay(archive, **options).land(len(events_by_file))
    job = build_stream_job(archive.warehouse, list(monitors.MONITORS.values()))
    job.run()
    return job


def make_timestamp(hour: int, minute: int, second: int = 0) -> datetime:
    return datetime(2025, 1, 10, hour, minute, second)


def test_volume_window_includes_start_boundary_and_late_events(monitored):
    assert to_multiset(monitored.read(monitors.WindowVolume)) == to_multiset(
        [
            (make_timestamp(9, 55), "POS", "FEE", 1, 2, 2),
            (make_timestamp(10, 0), "POS", "DEBIT", 1, 100, 100),
            (make_timestamp(10, 5), None, "DEBIT", 1, 1, 1),
            (make_timestamp(10, 10), "POS", "DEBIT", 1, 30, 30),
            (make_timestamp(10, 15), "POS", "DEBIT", 1, 4, 4),
            (make_timestamp(10, 20), "POS", "CREDIT", 1, 25, 25),
        ]
    )


def test_velocity_alerts_fire_at_exact_count_or_amount_threshold(monitored):
    assert to_multiset(monitored.read(monitors.VelocityAlerts)) == to_multiset(
        [
            ("A1", make_timestamp(9, 55), 1, 100),
            ("A1", make_timestamp(10, 0), 2, 101),
            ("A1", make_timestamp(10, 5), 2, 31),
            ("A1", make_timestamp(10, 10), 2, 34),
        ]
    )


def test_late_event_merges_sessions_across_gaps_of_exactly_300_seconds(monitored):
    assert to_multiset(monitored.read(monitors.ActivitySessions)) == to_multiset(
        [
            ("A1", make_timestamp(9, 59), make_timestamp(10, 15), 5, -137),
            ("A1", make_timestamp(10, 20, 1), make_timestamp(10, 20, 1), 1, 25),
        ]
    )


def test_second_limit_breach_raises_new_alert(monitored):
    assert to_multiset(monitored.read(monitors.LimitAlerts)) == to_multiset(
        [
            ("below", "A1", make_timestamp(10, 5), 0, 0, -1),
            ("bridge", "A1", make_timestamp(10, 10), 0, 18, -12),
        ]
    )
