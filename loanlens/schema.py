"""Schemas and constraints for the nine credit database tables, plus the raw feed schemas.

Parquet does not enforce keys, lengths or defaults, so they are declared here as the single source
of truth for all readers, validators and writers.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NOW = "now"

# Allowed values for the two enum columns.
GENDERS = ("male", "female", "other")
LOAN_STATUSES = ("active", "closed", "defaulted", "charged_off", "past_due")

_STORAGE_TYPES = {
    "uuid": StringType(),
    "text": StringType(),
    "enum": StringType(),
    "json": StringType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``default`` is the value for an omitted column, as a string, or ``NOW``. ``parent`` names the
    table that a foreign key references. Required foreign keys behave as ON DELETE CASCADE, and
    optional ones as ON DELETE SET NULL.
    """

    name: str
    kind: str
    length: int | None = None
    digits: tuple[int, int] | None = None
    choices: tuple[str, ...] = ()
    minimum: int | None = None
    required: bool = False
    default: str | None = None
    parent: str | None = None

    @property
    def data_type(self) -> DataType:
        """The Spark type that the column is stored as."""
        return DecimalType(*self.digits) if self.digits else _STORAGE_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    """A table definition: a UUID primary key followed by attribute columns."""

    name: str
    key: str
    attributes: tuple[Field, ...]
    comment: str | None = None
    partition_by: str | None = None

    @property
    def fields(self) -> tuple[Field, ...]:
        """The primary key and attribute fields, in schema order."""
        return (Field(self.key, "uuid", required=True), *self.attributes)

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference another table."""
        return [field for field in self.attributes if field.parent]

    @property
    def owner(self) -> Field | None:
        """The required foreign key through which deletes cascade to this table, if any."""
        return next((field for field in self.foreign_keys if field.required), None)

    @property
    def optional_keys(self) -> list[Field]:
        """The foreign keys that are set to null when their parent is deleted."""
        return [field for field in self.foreign_keys if not field.required]

    @property
    def struct(self) -> StructType:
        """The Spark schema. Every column is nullable, as when reading Parquet."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.columns.index(name)]


_MONEY_PRECISION_SCALE = (14, 2)
_CREATED_AT = Field("created_at", "timestamp", required=True, default=NOW)
_UPDATED_AT = Field("updated_at", "timestamp", required=True, default=NOW)
_CUSTOMER_ID = Field("customer_id", "uuid", required=True, parent="customers")
_LOAN_ID = Field("loan_id", "uuid", required=True, parent="loans")

CUSTOMERS = Table(
    "customers",
    "customer_id",
    (
        Field("external_customer_id", "text", length=100),
        Field("first_name", "text", length=150),
        Field("last_name", "text", length=150),
        Field("birth_date", "date"),
        Field("gender", "enum", choices=GENDERS),
        Field("job", "text", length=100),
        Field("zip_code", "text", length=20),
        Field("region", "text", length=100),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    comment="Master record of every registered customer",
)

ACCOUNTS = Table(
    "accounts",
    "account_id",
    (
        _CUSTOMER_ID,
        Field("account_type", "text", length=50),
        Field("account_open_date", "date"),
        Field("account_status", "text", length=50),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

LOANS = Table(
    "loans",
    "loan_id",
    (
        Field("account_id", "uuid", required=True, parent="accounts"),
        Field("product_type", "text", length=100),
        Field("origination_date", "date"),
        Field(
            "principal_amount",
            "decimal",
            digits=_MONEY_PRECISION_SCALE,
            minimum=0,
            required=True,
        ),
        Field(
            "outstanding_balance",
            "decimal",
            digits=_MONEY_PRECISION_SCALE,
            default="0.00",
        ),
        Field("term_months", "int"),
        Field("interest_rate", "decimal", digits=(7, 4)),
        Field("loan_status", "enum", choices=LOAN_STATUSES, default="active"),
        Field("next_payment_due_date", "date"),
        Field("last_payment_date", "date"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    comment="Product, terms and current status of every loan",
)

PAYMENTS = Table(
    "payments",
    "payment_id",
    (
        _LOAN_ID,
        Field("payment_date", "date", required=True),
        Field(
            "payment_amount",
            "decimal",
            digits=_MONEY_PRECISION_SCALE,
            minimum=0,
            required=True,
        ),
        Field("payment_method", "text", length=50),
        Field("balance_after", "decimal", digits=_MONEY_PRECISION_SCALE),
        _CREATED_AT,
    ),
)

CREDIT_HISTORY = Table(
    "credit_history",
    "credit_history_id",
    (
        _CUSTOMER_ID,
        Field("report_date", "date", required=True),
        Field("score_source", "text", length=100),
        Field("score_value", "decimal", digits=(8, 2)),
        Field("total_accounts", "int"),
        Field("delinquent_accounts", "int"),
        Field("revolving_utilization", "decimal", digits=(6, 4)),
        _CREATED_AT,
    ),
)

DELINQUENCIES = Table(
    "delinquencies",
    "delinquency_id",
    (
        _LOAN_ID,
        Field("as_of_date", "date", required=True),
        Field("days_past_due", "int", default="0"),
        Field("d30", "boolean", default="false"),
        Field("d60", "boolean", default="false"),
        Field("d90", "boolean", default="false"),
        Field("default_flag", "boolean", default="false"),
        Field("default_date", "date"),
        _CREATED_AT,
    ),
    comment="Dated observations of arrears, with the label that models learn from",
)

FEATURE_STORE = Table(
    "feature_store",
    "feature_id",
    (
        _LOAN_ID,
        Field("snapshot_date", "date", required=True),
        Field("feature_json", "json"),
        _CREATED_AT,
    ),
    partition_by="snapshot_date",
)

MODEL_RUNS = Table(
    "model_runs",
    "run_id",
    (
        Field("model_name", "text", length=200, required=True),
        Field("model_version", "text", length=50),
        Field("run_date", "timestamp", required=True, default=NOW),
        Field("metrics", "json"),
        Field("artifact_path", "text", length=500),
    ),
)

PREDICTIONS = Table(
    "predictions",
    "prediction_id",
    (
        Field("run_id", "uuid", parent="model_runs"),
        Field("loan_id", "uuid", parent="loans"),
        Field("snapshot_date", "date", required=True),
        Field("probability", "decimal", digits=(6, 4), required=True),
        Field("threshold", "decimal", digits=(6, 4)),
        Field("predicted_label", "boolean"),
        Field("explain_json", "json"),
        _CREATED_AT,
    ),
    partition_by="snapshot_date",
)

# Topologically ordered (parents before children), so iteration follows the cascade order.
TABLES = {
    table.name: table
    for table in (
        CUSTOMERS,
        ACCOUNTS,
        LOANS,
        PAYMENTS,
        CREDIT_HISTORY,
        DELINQUENCIES,
        FEATURE_STORE,
        MODEL_RUNS,
        PREDICTIONS,
    )
}

# Maps application column names to their headers in the source files.
APPLICATION_HEADERS = {
    "age": "Age",
    "sex": "Sex",
    "job": "Job",
    "loan_amount": "LoanAmount",
    "loan_duration": "LoanDuration",
    "loan_purpose": "LoanPurpose",
    "risk": "Risk",
    "branch_code": "BranchCode",
    "remarks": "Remarks",
}

_CHANGE_FEED_SCHEMA = (
    "change_id bigint, batch_id bigint, changed_at timestamp, "
    "target_table string, change_kind string, row_key string, payload string"
)

FEED_SCHEMAS = {
    "applications": "application_id bigint, delivered_on date, "
    + ", ".join(f"{column} string" for column in APPLICATION_HEADERS),
    "score_requests": "request_id bigint, sent_at timestamp, channel string, body string",
    "row_changes": _CHANGE_FEED_SCHEMA,
    "mixed_changes": _CHANGE_FEED_SCHEMA,
}


def find_dependent_tables(table_names: Iterable[str]) -> list[str]:
    """Return the other tables that reference any of the given tables, directly or transitively."""
    roots = set(table_names)
    dependents: list[str] = []
    for table in TABLES.values():
        parents = {field.parent for field in table.foreign_keys}
        if table.name not in roots and parents & roots.union(dependents):
            dependents.append(table.name)
    return dependents
