"""A small test dataset with many ties, duplicates, nulls and boundary values.

All data is synthetic, and much of it is intentionally malformed.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tallyloom import model
from tallyloom.quality.rules import DISPOSITIONS, default_rules
from tests.support import account, csv_line, customer, to_json_line, transaction

# The last two IDs sort differently in code point order and UTF-16 order.
EDGE_CASE_CUSTOMER_IDS = [
    *(f"c{n}" for n in range(16)),
    "C1",
    "c 1",
    "\tc1",
    "é",
    "ｚ",
    "😀",
]
EDGE_CASE_ACCOUNT_IDS = [
    *(f"a{n}" for n in range(30)),
    "A1",
    "a'1",
    "a1\xa0",
    "UNKNOWN",
    "ｚ",
    "😀",
]

EDGE_CASE_DATES = [
    *(
        "29/02/2024",
        "29/02/2025",
        "31/04/2025",
        "4/7/2024",
        "2024-2-3",
        "2025-02-30",
        "20250101",
    ),
    *(
        "1735689599",
        "1735689600",
        "-1",
        "-315619200",
        "0",
        "17356896000",
        "+5",
        "2025-01-01T00",
    ),
    *("٢٠٢٥-٠١-٠١", "2025-01-01\t", "unknown"),
]
EDGE_CASE_TIMES = [
    "24:00:00",
    "9:05:00",
    "10:00",
    "10:00:60",
    "23:59:59",
    "00:00:00",
    "10:00:00.5",
]
EDGE_CASE_AMOUNTS = [
    *(
        "0",
        "-0.004",
        "1.005",
        "-1.005",
        "+7",
        "1e2",
        "1.5E-1",
        "123456789012345.67",
        "1e17",
    ),
    *(
        "10000000000000000",
        "1,000.5",
        "n/a",
        "NaN",
        "Infinity",
        "1_000",
        "0x10",
        "1d",
        "١٢",
    ),
]
EDGE_CASE_JSON_TOKENS = [
    *('"12.50"', '" 25 "', '""', '" "', '"n/a"', '"1e2"', '"-5.00"'),
    *("-5.00", "1.005", "1e2"),
]


class _TestDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, typical_values, edge_values=(), rate=0.06):
        """Return a typical value or, with probability `rate`, an invalid or edge-case one."""
        value = self.random.choice(typical_values)
        if value is None or self.random.random() >= rate:
            return value
        return self.random.choice(
            [*edge_values, None, "", "  ", f" {value}  ", value.lower()]
        )

    def customer(self) -> dict:
        birth_dates = [
            "2008-01-01",
            "2008-01-02",
            "2000-01-01",
            "1961-01-01",
            "1960-12-31",
        ]
        birth_dates.append("2027-06-01")
        return customer(
            self.pick(EDGE_CASE_CUSTOMER_IDS),
            first_name=self.pick(["Test", 'Te"st', "Test, Jnr", "Tést😀"]),
            dob=self.pick(birth_dates, EDGE_CASE_DATES, 0.4),
            gender=self.pick(model.GENDERS, ["X"], 0.2),
            province=self.pick(model.PROVINCES[:4], ["GAUTENG"], 0.3),
            segment=self.pick(["MASS", "PRIVATE"], rate=0.3),
            risk_score=self.pick(
                ["1", "10"], ["0", "+3", "007", "2.0", "2147483648", "high"], 0.5
            ),
            kyc_status=self.pick(
                [*model.KYC_STATUSES, "VERIFIED", "VERIFIED"], ["LAPSED"], 0.3
            ),
            product_flags=self.pick(
                ["SA", "ca|SA|sa", " HL | PL ||", "|", "ZZ|CA|HL|SA"], (), 0.2
            ),
        )

    def account(self, ids=EDGE_CASE_ACCOUNT_IDS) -> dict:
        mobile_numbers = [None, None, "\t", *(f"+27 00\t{n}" for n in range(40))]
        return account(
            self.pick(ids),
            self.pick(EDGE_CASE_CUSTOMER_IDS, ["nobody"], 0.15),
            account_type=self.pick(model.ACCOUNT_TYPES, ["LOAN"], 0.2),
            account_status=self.pick(["ACTIVE", "ACTIVE", "CLOSED"], ["FROZEN"], 0.3),
            open_date=self.pick(
                ["2020-01-15", "2025-02-01", "2025-07-05"], EDGE_CASE_DATES, 0.3
            ),
            product_tier=self.pick(["BASIC"], ["PREMIUM"], 0.3),
            mobile_number=self.pick(mobile_numbers),
            credit_limit=self.pick([None, "50.00", "0", "-10"], EDGE_CASE_AMOUNTS, 0.2),
            current_balance=self.pick(
                ["100.00", "0.00", "-50.00", "-75.25"], EDGE_CASE_AMOUNTS, 0.3
            ),
            last_activity_date=self.pick(
                ["2025-03-10", "2025-12-01"], EDGE_CASE_DATES, 0.3
            ),
        )

    def transaction(self, days: list[str], ids: int) -> dict:
        rng = self.random
        times = [
            "08:00:00",
            "08:00:00",
            "08:04:59",
            "08:05:00",
            "08:05:01",
            "08:10:01",
            "08:30:00",
        ]
        coordinates = ["-26.5,28.25", "-33.9, 18.4", "26.5,-151.75", "90,0"]
        coordinates += ["91,0", "-26.5", ",28", "1,2,3"]
        location = {
            "province": self.pick(model.PROVINCES[:4], rate=0.2),
            "city": self.pick(["Testville", "Tëst\\ville"], rate=0.2),
            "coordinates": self.pick(
                coordinates, ["NaN,NaN", "no fix", "1e1,2E1"], 0.2
            ),
        }
        metadata = {
            "device_id": None if rng.random() > 0.04 else f"d{rng.randrange(40)}",
            "session_id": None,
            "retry_flag": rng.choice([True, False, None]),
        }
        return transaction(
            self.pick(["hot"] if rng.random() < 0.1 else [f"t{rng.randrange(ids)}"]),
            self.pick(
                ["busy"]
                if rng.random() < 0.4
                else [*EDGE_CASE_ACCOUNT_IDS, "new1", "new2", "never"]
            ),
            transaction_date=self.pick(days, EDGE_CASE_DATES, 0.12),
            transaction_time=self.pick(times, EDGE_CASE_TIMES),
            transaction_type=self.pick([*model.TRANSACTION_TYPES, "DEBIT"], ["REFUND"]),
            merchant_category=self.pick(
                ["GROCERY", "FUEL", "RENT", "RETAIL"], rate=0.2
            ),
            merchant_subcategory=self.pick([None, "Corner shop"], rate=0.3),
            amount=self.pick(
                ["25.00", "25.0", "100.00"],
                [*EDGE_CASE_AMOUNTS, *EDGE_CASE_JSON_TOKENS * 2, '"'],
                0.2,
            ),
            currency=self.pick(["ZAR"], ["R", "rands", "710", "ZAR ", "USD"], 0.12),
            channel=self.pick([*model.CHANNELS, "POS", "ATM"], ["QR"]),
            location=location if rng.random() > 0.05 else None,
            metadata=metadata if rng.random() > 0.05 else None,
        )

    def numbered(self, rows: list[dict]) -> list[dict]:
        """Assign non-consecutive line numbers and return the rows in random order."""
        rows = [{"line_no": 3 * i + 1} | row for i, row in enumerate(rows)]
        return self.random.sample(rows, len(rows))

    def lines(self, file_names: list[str], lines: list[str]) -> list[dict]:
        return self.numbered(
            [
                {"file_name": self.random.choice(file_names), "line": line}
                for line in lines
            ]
        )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _TestDataGenerator(seed)
    rng = generator.random
    days = [
        "2025-01-10",
        "2025-02-09",
        "2025-02-10",
        "2025-03-11",
        "2025-03-12",
        "2025-07-05",
    ]
    customers = [*(generator.customer() for _ in range(50)), customer("owner")]
    accounts = [*(generator.account() for _ in range(80)), account("busy", "owner")]
    accounts += [
        account(f"card{balance}", "owner", account_type="credit", credit_limit="50.00")
        | {"current_balance": balance}
        for balance in ("-50.00", "-50.01", "20.00", None)
    ]
    transactions = [generator.transaction(days, 1500) for _ in range(900)]

    file_names = [
        "feed_1.jsonl",
        "feed_10.jsonl",
        "feed_2.jsonl",
        "feed 3%20+é=.jsonl",
        "_feed*4:",
    ]
    arrival_time = datetime(2026, 1, 1, 8, 10)
    events = generator.numbered(
        [
            generator.transaction(["2026-01-01"], 700)
            | {
                "file_name": rng.choice(file_names),
                "arrived_at": arrival_time + timedelta(seconds=rng.randrange(4) / 2),
            }
            for _ in range(600)
        ]
    )
    updates = [
        generator.account([*EDGE_CASE_ACCOUNT_IDS[:12], "new1", "new2", "new3"])
        | {"extract_date": date(2025, 12, 31) + timedelta(days=rng.randrange(5))}
        for _ in range(80)
    ]
    updates.append(account("busy", "owner") | {"extract_date": date(2026, 1, 2)})

    def build_csv_lines(records: list[dict]) -> list[str]:
        header = csv_line(records[0])
        sample = csv_line(records[-1].values())
        malformed_lines = [
            "",
            "   ",
            "\t",
            sample[:20],
            f"{sample},EXTRA",
            f"{sample},",
            header,
        ]
        return [
            header,
            *malformed_lines,
            *(csv_line(record.values()) for record in records),
        ]

    valid_line = to_json_line(transaction("whole", "busy"))
    valid_tokens = (None, "25.00", "25.0", *EDGE_CASE_JSON_TOKENS)
    json_lines = [
        *(
            to_json_line(record)
            for record in transactions
            if record["amount"] in valid_tokens
        ),
        *(
            "",
            "  ",
            "[]",
            "null",
            "7",
            '"text"',
            "{}",
            valid_line[:-9],
            f"{valid_line} x",
            f"{valid_line}{valid_line}",
        ),
        *(
            f"[{valid_line}]",
            f"  {valid_line} ",
            '{"Amount": 1, "tags": [1], "on": true, "location": null}',
        ),
        valid_line.replace('"ZAR"', "710")
        .replace('"2025-03-10"', "1741564800")
        .replace("whole", "n"),
    ]
    issue_types = [rule.issue_type for rule in default_rules().sources["transactions"]]
    rules = [
        {
            "rule_set": rule_set,
            "issue_type": issue_type,
            "dq_code": rng.choice([*model.DQ_CODES, "it's \\ ${spark.app.name}"]),
            "precedence": rng.randrange(-1, 2),
            "disposition": rng.choice([*DISPOSITIONS, "FLAG", " reject", "ignore"]),
            "handling_action": "TRIED",
        }
        for rule_set in ("default", "Default", "a/b=c", "")
        for issue_type in rng.sample(
            [*issue_types, " missing_required", "no such issue"], 11
        )
    ]
    return {
        "raw_customers": generator.numbered(customers),
        "raw_accounts": generator.numbered(accounts),
        "raw_transactions": generator.numbered(transactions),
        "stream_events": events + rng.sample(events, 40),
        "account_updates": generator.numbered(updates),
        "customer_lines": generator.lines(
            ["c_1.csv", "c_2.csv"], build_csv_lines(customers)
        ),
        "account_lines": generator.lines(["a_1.csv"], build_csv_lines(accounts)),
        "transaction_lines": generator.lines(file_names, json_lines),
        "dq_rules": rules,
        "reviewed_transactions": [
            record | {"verdict": rng.choice([" fraud", "GENUINE", None, "?"])}
            for record in transactions
        ],
    }
