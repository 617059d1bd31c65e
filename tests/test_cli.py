"""End-to-end CLI tests, from a settings file to the output tables."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from importlib import resources

import pytest
import yaml

from tallyloom import cli
from tallyloom.quality.rules import default_rules
from tallyloom.settings import load_settings
from tallyloom.streaming.monitors import MONITORS
from tests.support import (
    account,
    collect_by_key,
    customer,
    transaction,
    write_csv,
    write_jsonl,
)


def test_loads_example_settings():
    settings = load_settings(
        str(resources.files("tallyloom") / "config/settings.example.yaml")
    )
    assert (settings.run_time, settings.stage) == (
        datetime(2026, 1, 1, tzinfo=UTC),
        "3",
    )
    assert settings.rules == default_rules()
    assert (settings.stream.idle_seconds, set(settings.stream.monitors)) == (
        60,
        set(MONITORS),
    )


def write_settings(folder) -> str:
    batch = [transaction("known"), transaction("orphan", "A2")]
    write_jsonl(folder / "transactions" / "1.jsonl", batch)
    write_jsonl(folder / "feed" / "1.jsonl", [transaction("live")])
    config = {
        "input": {
            "customers_path": write_csv(folder / "customers.csv", [customer()]),
            "accounts_path": write_csv(folder / "accounts.csv", [account()]),
            "transactions_path": str(folder / "transactions"),
        },
        "output": {
            f"{name}_path": str(folder / name)
            for name in ("bronze", "silver", "gold", "dq_report")
        },
        "streaming": {
            "stream_input_path": str(folder / "feed"),
            "stream_gold_path": str(folder / "stream_gold"),
        },
    }
    (folder / "settings.yaml").write_text(yaml.safe_dump(config))
    return str(folder / "settings.yaml")


def test_daily_workflow_end_to_end(spark, tmp_path, capsys):
    settings_path = write_settings(tmp_path)

    def run_cli(*args: str) -> int:
        return cli.main(
            ["--config", settings_path, "--run-time", "2026-02-03T04:05:06", *args]
        )

    assert run_cli("run") == 0
    report = json.loads((tmp_path / "dq_report").read_text())
    assert report["run_timestamp"] == "2026-02-03T04:05:06Z"

    # A single transaction cannot match the expected distributions, but all other audits must pass.
    assert run_cli("audit") == cli.EXIT_AUDIT_FINDINGS
    assert {line.split()[0] for line in capsys.readouterr().out.splitlines()} == {
        "acceptance"
    }

    extract_path = write_csv(
        tmp_path / "daily.csv", [{"extract_date": "2026-01-02"} | account("A2")]
    )
    for args in (
        ["merge-accounts", extract_path],
        ["merge-events"],
        ["gold"],
        ["wide"],
        ["by-month"],
    ):
        assert run_cli(*args) == 0
    statement = """SELECT transaction_id, current_balances.current_balance FROM fact_transactions
        JOIN dim_accounts USING (account_sk) LEFT JOIN current_balances USING (account_id)"""
    assert run_cli("sql", statement, "--output", str(tmp_path / "answer")) == 0
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert collect_by_key(result_df, *result_df.columns) == {
        "known": 87.5,
        "live": 87.5,
        "orphan": None,
    }


def test_incremental_load_updates_tables_used_by_other_commands(
    spark, tmp_path, capsys
):
    settings_path = write_settings(tmp_path)
    assert cli.main(["--config", settings_path, "run"]) == 0
    late_duplicate = transaction(" known ", amount="99", transaction_time="11:00:00")
    write_jsonl(
        tmp_path / "transactions" / "2.jsonl", [transaction("second"), late_duplicate]
    )

    for command in ("load-new-files", "gold"):
        assert cli.main(["--config", settings_path, command]) == 0
        fact_df = spark.read.parquet(str(tmp_path / "gold" / "fact_transactions"))
        assert collect_by_key(fact_df, "transaction_id", "amount", "dq_flag") == {
            "known": (12.5, "DUPLICATE_DEDUPED"),
            "second": (12.5, None),
        }
    assert cli.main(["--config", settings_path, "audit"]) == cli.EXIT_AUDIT_FINDINGS
    assert {line.split()[0] for line in capsys.readouterr().out.splitlines()} == {
        "acceptance"
    }


def test_failed_command_returns_failure_exit_code(spark, tmp_path):
    assert cli.main(["--config", write_settings(tmp_path), "gold"]) == cli.EXIT_FAILED


def test_invalid_settings_report_error_without_starting_job(tmp_path, capsys):
    (tmp_path / "settings.yaml").write_text("input: {}")
    with pytest.raises(SystemExit, match="2"):
        cli.main(["--config", str(tmp_path / "settings.yaml"), "run"])
    assert "'output'" in capsys.readouterr().err
