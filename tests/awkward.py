"""Generate a random edge-case export that satisfies only the schema's hard constraints.

Primary keys are unique and required columns are non-null. Everything else exercises edge cases:
nulls, ties, orphaned foreign keys, skewed keys, boundary values and malformed JSON. All names,
messages and corrupted text are synthetic.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from loanlens.schema import LOAN_STATUSES, TABLES, Field
from tests.builders import uid

JOBS = ["skilled", "skilled", "Skilled", "skilled ", "", None]
JOBS += ["a.b", "a\r\nb", "a\rb", 'say "hi", `x`', "ñ\n😀", "￮"]
PRODUCTS = ["car", "car", "Car", "radio/TV", "job_x", "back\\slash", "NA", None]
DAYS_LATE = [None, -3, 0, 0, 0, 29, 30, 59, 60, 89, 90, 91, 200]
FLAGS = [True, False, False, None]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    '[{"a": 1}]',
    '"text"',
    '{"a": ',
    "{} {}",
    "{'a': 1}",
]

VALID_VALUES = {
    "text": ["plain", "", " x ", "null", "😀" * 20],
    "enum": [],
    "int": ["0", "+12", " 007 ", "-2147483648", 36],
    "decimal": ["0", "12.345", " 40.125 ", "-0.004", "+7", "99.99994", 12],
    "date": ["2024-02-29", " 2025-07-01 "],
    "boolean": ["true", " FALSE ", True],
    "timestamp": ["2025-07-01 10:00:00Z"],
    "json": ['{"a": 1}'],
}
INVALID_VALUES = {
    "uuid": ["L-1", "", uid(1) + "\n", " " + uid(1)],
    "text": ["😀" * 21, "x" * 101, "x" * 501],
    "enum": ["Active", "female ", ""],
    "int": ["2147483648", "1.0", "", "١٢", "1\n"],
    "decimal": [
        "-0.005",
        "-25",
        "999999999999.995",
        "99.99995",
        "1e3",
        ".5",
        "5.",
        "1,5",
    ],
    "date": ["2025-02-29", "2025-7-1", "2025", "2025-07-01T00:00", ""],
    "boolean": ["yes", "1"],
    "timestamp": ["soon"],
    "json": ["{"],
}
APPLICATION_VALUES = {
    "age": ["30", "45", " 7 ", "61", "22", "999", "NA", "", None, "1000", "-5", "27.5"],
    "sex": ["male", "female", "other", "male", "female", "None", None, "Male"],
    "job": [*JOBS, "😀" * 100, "x" * 101, "#N/A N/A", "\0\t"],
    "loan_amount": [
        *"250 1000.005 8000 3100 0 -0.004 +9 -0.005 1e3 nan".split(),
        " 12.5 ",
        None,
    ],
    "loan_duration": ["6", "24", " +36 ", "48", "-1", "null", None, "2147483648"],
    "loan_purpose": PRODUCTS,
    "risk": ["Risk", "No Risk", "No Risk", "risk", "No Risk ", None],
    "branch_code": ["014", "9223372036854775807", "7", "7", "7", "-1.#IND"],
    "remarks": [
        'a, "b"',
        "line\nbreak",
        "a\r\nb\rc",
        "\\",
        '\\"',
        " ",
        '"',
        "#",
        "x" * 5_000,
        None,
    ],
}


class _EdgeCaseGenerator(Random):
    def key(self, num_keys: int, hot_share: float = 1 / 3) -> str:
        """Return a key skewed toward key 1, occasionally outside the ``num_keys`` existing keys."""
        return uid(1 if self.random() < hot_share else self.randint(1, num_keys + 2))

    def day(self) -> date:
        month = date(2024, 1, 1) + timedelta(days=31 * self.randint(0, 18))
        return month.replace(day=1) + timedelta(days=self.choice([-1, -1, 0, 1, 14]))

    def stored_at(self, day: date) -> datetime:
        delay = timedelta(
            days=self.choice([-1, 0, 0, 1, 100]), microseconds=self.choice([0, -1])
        )
        return datetime(day.year, day.month, day.day, tzinfo=UTC) + delay

    def money(self) -> Decimal:
        (cents,) = self.choices(
            [0, 100_000, int(self.lognormvariate(12, 1.5))], weights=[1, 2, 17]
        )
        return Decimal(cents).scaleb(-2)

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def dated(self, column: str, day: date | None = None) -> dict:
        day = day or self.day()
        return {column: day, "created_at": self.stored_at(day)}

    def quarter_end(self) -> date:
        return date.fromisoformat(
            self.choice(["2024-03-31", "2024-06-30", "2024-12-31", "2025-03-31"])
        )

    def document(self, payload: dict) -> str | None:
        if self.random() < 0.08:
            return self.choice(MALFORMED_JSON)
        return json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def number(self):
        return self.choice(
            [1, -0.25, 0.25, 0, 1e-7, 12345678.5, "3", None, True, [1], {"value": 1}]
        )

    def payload_value(self, field: Field):
        if self.random() < 0.06:
            return self.choice([None, *INVALID_VALUES[field.kind]])
        if field.kind == "uuid":
            return self.key(ROW_COUNTS[field.parent])
        return self.choice([*VALID_VALUES[field.kind], *field.choices])

    def request_body(self) -> str | None:
        valid = {
            "principal_amount": [
                250,
                20000.0,
                "5000",
                " 1e3 ",
                20000.01,
                -1,
                999.99,
                1e300,
            ],
            "term_months": [4, 72, 73, "36", 36.0, "36.0", "1.2e1", -2147483648],
            "age": [17, 18, 75, 76, " 30 "],
            "gender": ["male", "female", "Male", ""],
            "job": [job for job in JOBS if job is not None] + ["unseen", "$", "12"],
            "product_type": [product for product in PRODUCTS if product],
        }
        invalid = [
            None,
            True,
            [1],
            {"a": 1},
            36.5,
            "+5",
            "05",
            "NaN",
            "1e999",
            2147483648,
            "1 2",
        ]
        payload = {
            k: self.choice(invalid if self.random() < 0.04 else v)
            for k, v in valid.items()
        }
        return self.document(
            {k: v for k, v in payload.items() if self.random() < 0.98} | {"Age": 1}
        )


ROW_COUNTS = {
    "customers": 60,
    "accounts": 70,
    "loans": 120,
    "payments": 900,
    "credit_history": 300,
    "delinquencies": 1_200,
    "feature_store": 300,
    "model_runs": 4,
    "predictions": 600,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate partial rows for every table and feed, as input to ``builders.write_export``."""
    rng = _EdgeCaseGenerator(seed)
    factories = _table_row_factories(rng)
    tables = {
        name: [factories[name]() for _ in range(size)]
        for name, size in ROW_COUNTS.items()
    }
    for name, rows in tables.items():
        for row_number, row in enumerate(rows, start=1):
            row[TABLES[name].key] = uid(row_number)
    return tables | _generate_feeds(rng)


def _table_row_factories(rng: _EdgeCaseGenerator) -> dict:
    def random_loan_id() -> str:
        return rng.key(ROW_COUNTS["loans"])

    def random_attribution():
        entry = {"feature": rng.choice(["age", "Age", "", 7]), "value": rng.number()}
        return rng.choice([entry, entry, entry, json.dumps(entry), None, [entry], {}])

    return {
        "customers": lambda: {
            "external_customer_id": rng.choice(
                [None, "", " ", f"E{rng.randint(1, 25)}"]
            ),
            "first_name": rng.choice(["Añá", " AÑÁ ", "Ana", " ", None]),
            "last_name": rng.choice(["Vek", "vek ", ""]),
            "birth_date": rng.maybe(date(rng.choice([1974, 1975, 1994, 1995]), 12, 31)),
            "gender": rng.choice(["male", "female", "other", "Male", "", None]),
            "job": rng.choice(JOBS),
            "region": rng.choice(["North", "North", "north", "", None]),
        },
        "accounts": lambda: {
            "customer_id": rng.key(ROW_COUNTS["customers"]),
            "account_type": rng.maybe("checking"),
            "account_status": rng.maybe("active"),
        },
        "loans": lambda: {
            "account_id": rng.key(ROW_COUNTS["accounts"]),
            "product_type": rng.choice(PRODUCTS),
            "origination_date": rng.maybe(rng.day()),
            "principal_amount": rng.money() - (rng.random() < 0.05),
            "outstanding_balance": rng.maybe(rng.money() - (rng.random() < 0.1)),
            "term_months": rng.maybe(rng.choice([-6, 0, 12, 36])),
            "interest_rate": rng.choice([None, "0", "0.075", "0.2", "-0.01"]),
            "loan_status": rng.choice([*LOAN_STATUSES, "active", "Active", None]),
            "last_payment_date": rng.maybe(rng.day()),
            "created_at": rng.stored_at(rng.day()),
        },
        "payments": lambda: {
            "loan_id": random_loan_id(),
            **rng.dated("payment_date"),
            "payment_amount": rng.money() - (rng.random() < 0.02),
            "payment_method": rng.choice(["card", "card ", "", None]),
            "balance_after": rng.choice([None, rng.money(), -5]),
        },
        "credit_history": lambda: {
            "customer_id": rng.key(ROW_COUNTS["customers"]),
            **rng.dated("report_date"),
            "score_source": rng.choice(["north", "North", None]),
            "score_value": rng.choice([None, "-0.01", "649.99", "650", "700"]),
        },
        "delinquencies": lambda: {
            # Limit skew: a loan with over 25% of the fact rows could produce duplicate band edges.
            "loan_id": rng.key(ROW_COUNTS["loans"], hot_share=0.2),
            **rng.dated("as_of_date"),
            "days_past_due": rng.choice(DAYS_LATE),
            "d30": rng.choice(FLAGS),
            "default_flag": rng.choice(FLAGS),
        },
        "feature_store": lambda: {
            "loan_id": random_loan_id(),
            **rng.dated("snapshot_date", rng.choice([rng.quarter_end(), None])),
            "feature_json": rng.document(
                {"debt_ratio": rng.number(), "Monthly_Income": 1}
            ),
        },
        "model_runs": lambda: {
            "model_name": "forest",
            "model_version": rng.maybe("1"),
            "metrics": rng.document({"accuracy": rng.number()}),
        },
        "predictions": lambda: {
            "run_id": rng.maybe(rng.key(ROW_COUNTS["model_runs"])),
            "loan_id": rng.maybe(random_loan_id()),
            **rng.dated(
                "snapshot_date", rng.choice([rng.quarter_end(), date(2025, 7, 1)])
            ),
            "probability": rng.choice(
                ["0", "0.05", "0.5", "1", "1.5", "-0.1", f"{rng.random():.4f}"]
            ),
            "threshold": rng.choice([None, "0.5", "0.05"]),
            "predicted_label": rng.choice(FLAGS),
            "explain_json": rng.document(
                {
                    "top": rng.choice(
                        [
                            [
                                random_attribution(),
                                random_attribution(),
                                random_attribution(),
                            ],
                            "[]",
                        ]
                    )
                }
            ),
        },
    }


def _generate_feeds(rng: _EdgeCaseGenerator) -> dict[str, list[dict]]:
    start = datetime(2025, 11, 2, 8, tzinfo=UTC)

    def random_timestamp() -> datetime:
        return start + timedelta(
            minutes=20 * rng.randint(0, 12), microseconds=rng.choice([0, -1])
        )

    def random_change(change_id: int) -> dict:
        table = TABLES[
            rng.choice([*TABLES, "customers", "accounts", "loans", "loans", "payments"])
        ]
        kind = rng.choice(["insert"] * 10 + ["update"] * 10 + ["delete", "archive"])
        fill_rate = 0.95 if kind == "insert" else 0.4
        payload = {
            f.name: rng.payload_value(f)
            for f in table.attributes
            if rng.random() < fill_rate
        }
        new_key = uid(5_000 + rng.randint(0, 120))
        old_key = (
            uid(rng.randint(2, 60))
            if kind == "delete"
            else rng.key(ROW_COUNTS[table.name])
        )
        default_key = new_key if kind == "insert" else old_key
        return {
            "change_id": change_id,
            "batch_id": rng.randint(1, 400),
            "changed_at": random_timestamp(),
            "target_table": rng.choice([table.name] * 30 + ["Loans"]),
            "change_kind": kind,
            "row_key": rng.choice([default_key] * 12 + [new_key, old_key, None, "7"]),
            "payload": (
                None if kind == "delete" else rng.document(payload | {table.key: "x"})
            ),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=30) + [rows[0]] * 20
        return rng.sample(rows, len(rows))

    delivery_dates = [date(2024, 12, 30), date(2025, 1, 6), date(2025, 6, 30)]
    return {
        "applications": [
            {
                "application_id": application_id,
                "delivered_on": rng.choice(delivery_dates),
            }
            | {name: rng.choice(values) for name, values in APPLICATION_VALUES.items()}
            for application_id in range(400)
        ],
        "score_requests": add_duplicates(
            [
                {
                    "request_id": request_id,
                    "sent_at": random_timestamp(),
                    "channel": rng.choice(["web", "Web", None]),
                    "body": rng.request_body(),
                }
                for request_id in range(300)
            ]
        ),
        "row_changes": add_duplicates(
            [random_change(change_id) for change_id in range(800)]
        ),
    }
