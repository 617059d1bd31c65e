"""Field parsers, natural keys and foreign keys for customers, accounts and transactions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallyloom import model
from tallyloom.functions.dates import combine_timestamp, parse_mixed_date, parse_time
from tallyloom.functions.numbers import parse_integer, parse_money, split_coordinates
from tallyloom.functions.text import (
    normalize_code,
    normalize_currency,
    normalize_text,
    strip_whitespace,
    unquote,
)
from tallyloom.operators.relational import derive
from tallyloom.quality.checks import raw, text
from tallyloom.quality.rules import RuleConfig
from tallyloom.sources.deliveries import (
    ACCOUNT_CSV,
    CUSTOMER_CSV,
    TRANSACTION_JSON,
    SourceLayout,
)

FieldParser = Callable[[str], str]


@dataclass(frozen=True)
class ForeignKey:
    """A ``column`` referencing the parent's ``key``, and the columns inherited from the parent."""

    column: str
    key: str
    inherited: Sequence[str] = ()


@dataclass(frozen=True)
class Entity:
    """The definition of one source record type.

    ``readers`` supplies parsers for fields that aren't plain text. ``computed`` columns are derived
    from the parsed ones. ``details`` are columns that no rule uses, derived only for loaded rows.
    Deduplication keeps the record that sorts first by ``preference`` for each key.
    """

    name: str
    key: str
    layout: SourceLayout
    bronze: model.Table
    silver: model.Table
    readers: Callable[[RuleConfig], Mapping[str, FieldParser]]
    preference: Sequence[str]
    computed: Mapping[str, str] = field(default_factory=dict)
    details: Mapping[str, str] = field(default_factory=dict)
    parent: ForeignKey | None = None

    @property
    def text_fields(self) -> list[str]:
        return [name for name, dtype in self.layout.fields.items() if dtype == "string"]

    def conform(self, records: DataFrame, book: RuleConfig) -> DataFrame:
        """Parse each field ``x``, keeping its raw (``raw_x``) and normalized (``text_x``) values."""
        fields = self.layout.fields
        parsers = self.readers(book)
        source_exprs = {
            n: unquote(n) if n in model.TOKEN_FIELDS else n for n in self.text_fields
        }
        normalized = records.selectExpr(
            f"* EXCEPT ({', '.join(fields)})",
            *(f"{name} AS {raw(name)}" for name in fields),
            *(
                f"{normalize_text(expr)} AS {text(name)}"
                for name, expr in source_exprs.items()
            ),
        )
        text_exprs = {name: text(name) for name in self.text_fields}
        parsed = derive(
            normalized,
            text_exprs | {name: parse(text(name)) for name, parse in parsers.items()},
        )
        return derive(parsed, self.computed) if self.computed else parsed


def _customer_parsers(_book: RuleConfig) -> dict[str, FieldParser]:
    code_parsers = dict.fromkeys(
        ["gender", "income_band", "segment", "kyc_status"], normalize_code
    )
    return {**code_parsers, "dob": parse_mixed_date, "risk_score": parse_integer}


def _account_parsers(_book: RuleConfig) -> dict[str, FieldParser]:
    code_fields = ["account_type", "account_status", "product_tier", "digital_channel"]
    return {
        **dict.fromkeys(code_fields, normalize_code),
        **dict.fromkeys(["open_date", "last_activity_date"], parse_mixed_date),
        **dict.fromkeys(["credit_limit", "current_balance"], parse_money),
        "mobile_number": strip_whitespace,
    }


def _transaction_parsers(book: RuleConfig) -> dict[str, FieldParser]:
    return {
        **dict.fromkeys(
            ["transaction_type", "merchant_category", "channel"], normalize_code
        ),
        "transaction_date": parse_mixed_date,
        "transaction_time": parse_time,
        "amount": parse_money,
        "currency": lambda value: normalize_currency(
            value, book.currency, book.currency_aliases
        ),
    }


def _transaction_details() -> dict[str, str]:
    latitude, longitude = split_coordinates(raw("location.coordinates"))
    return {
        "province": normalize_text(raw("location.province")),
        "city": normalize_text(raw("location.city")),
        "coordinates": normalize_text(raw("location.coordinates")),
        "latitude": latitude,
        "longitude": longitude,
        "device_id": normalize_text(raw("metadata.device_id")),
        "retry_flag": raw("metadata.retry_flag"),
        "origin": "'batch'",
    }


_LATEST_LINE_FIRST = ["-line_no"]
_EARLIEST_TIMESTAMP_FIRST = [
    "transaction_timestamp IS NULL",
    "transaction_timestamp",
    "line_no",
]

CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    layout=CUSTOMER_CSV,
    bronze=model.BRONZE_CUSTOMERS,
    silver=model.SILVER_CUSTOMERS,
    readers=_customer_parsers,
    preference=_LATEST_LINE_FIRST,
)
ACCOUNTS = Entity(
    name="accounts",
    key="account_id",
    layout=ACCOUNT_CSV,
    bronze=model.BRONZE_ACCOUNTS,
    silver=model.SILVER_ACCOUNTS,
    readers=_account_parsers,
    preference=_LATEST_LINE_FIRST,
    # Only the daily extracts are dated. The full extract precedes them all.
    details={"extract_date": "CAST(NULL AS date)"},
    parent=ForeignKey("customer_ref", key="customer_id"),
)
TRANSACTIONS = Entity(
    name="transactions",
    key="transaction_id",
    layout=TRANSACTION_JSON,
    bronze=model.BRONZE_TRANSACTIONS,
    silver=model.SILVER_TRANSACTIONS,
    readers=_transaction_parsers,
    preference=_EARLIEST_TIMESTAMP_FIRST,
    computed={
        "transaction_timestamp": combine_timestamp(
            "transaction_date", "transaction_time"
        )
    },
    details=_transaction_details(),
    parent=ForeignKey("account_id", key="account_id", inherited=["customer_id"]),
)
ENTITIES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)
