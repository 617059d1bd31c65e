"""Pipeline configuration: input sources, output paths, data quality rules and timing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import yaml

from tallyloom.model import BALANCE_SIGNS
from tallyloom.quality.rules import RuleConfig, default_rules, load_rules
from tallyloom.sources.deliveries import SourceExtract, SourceFormat
from tallyloom.sources.files import Location


@dataclass(frozen=True)
class StreamSettings:
    """Streaming job settings. Without ``idle_seconds``, the job drains the backlog and exits.

    ``max_files_per_batch`` splits pending files into micro-batches in file name order.
    ``state_buckets`` is the number of buckets that partition the stored state by key. It is derived
    from the account count unless set explicitly, and is fixed from the first batch onwards.
    """

    feed: SourceExtract
    output_path: Location
    poll_seconds: float = 10
    idle_seconds: float | None = None
    max_files_per_batch: int | None = None
    recent_limit: int = 50
    monitors: Sequence[str] = ()
    velocity_count: int = 10
    velocity_amount: Decimal | float = Decimal("25000.00")
    session_gap_seconds: int = 300
    state_buckets: int | None = None
    parallel_writes: bool = True
    table_format: str = "parquet"
    signs: Mapping[str, int] = field(default_factory=BALANCE_SIGNS.copy)


@dataclass(frozen=True)
class Settings:
    """Settings for a run. ``deliveries`` holds the customer, account and transaction sources."""

    deliveries: Mapping[str, SourceExtract]
    bronze_path: Location
    silver_path: Location
    gold_path: Location
    report_path: Location
    run_time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(microsecond=0)
    )
    stage: str = "2"
    table_format: str = "parquet"
    rules: RuleConfig = field(default_factory=default_rules)
    stream: StreamSettings | None = None
    spark: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")

    @property
    def run_date(self) -> date:
        return self.run_time.astimezone(UTC).date()


# Maps keys in the YAML streaming section to StreamSettings fields where the names differ.
_STREAM_KEYS = {
    "stream_gold_path": "output_path",
    "poll_interval_seconds": "poll_seconds",
    "quiesce_timeout_seconds": "idle_seconds",
}


def load_settings(path: str | Path) -> Settings:
    """Read a settings file such as ``config/settings.example.yaml``."""
    path = Path(path)
    config = yaml.safe_load(path.read_text(encoding="utf-8"))
    inputs = config["input"]
    outputs = config["output"]
    run_config = config.get("run") or {}
    dq_config = config.get("dq") or {}

    overrides: dict[str, Any] = {}
    if "time" in run_config:
        overrides["run_time"] = parse_run_time(str(run_config["time"]))
    if "stage" in run_config:
        overrides["stage"] = str(run_config["stage"])
    if "format" in outputs:
        overrides["table_format"] = outputs["format"]
    if "rules_path" in dq_config:
        overrides["rules"] = load_rules(path.parent / dq_config["rules_path"])
    if config.get("streaming"):
        overrides["stream"] = _parse_stream_settings(dict(config["streaming"]))

    source_format = SourceFormat(inputs.get("form", SourceFormat.TEXT))
    return Settings(
        deliveries={
            name: SourceExtract(inputs[f"{name}_path"], source_format)
            for name in ("customers", "accounts", "transactions")
        },
        bronze_path=outputs["bronze_path"],
        silver_path=outputs["silver_path"],
        gold_path=outputs["gold_path"],
        report_path=outputs["dq_report_path"],
        spark=config.get("spark") or {},
        **overrides,
    )


def parse_run_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_stream_settings(section: dict[str, Any]) -> StreamSettings:
    feed = SourceExtract(
        section.pop("stream_input_path"),
        SourceFormat(section.pop("form", SourceFormat.TEXT)),
    )
    return StreamSettings(
        feed, **{_STREAM_KEYS.get(key, key): section[key] for key in section}
    )
