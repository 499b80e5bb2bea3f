"""Explicit schemas for the data mart's tables. The library never infers a schema from data."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TIME = "timestamp_ntz"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


@dataclass(frozen=True)
class Table:
    """A table's name, column types and optional date partition column."""

    name: str
    types: dict[str, str] = field(hash=False)
    day_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def extended(self, **types: str) -> "Table":
        """Return a copy with extra audit columns, which readers of the base schema don't see."""
        return Table(self.name, self.types | types, self.day_column)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order and cast them to its types."""
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.types.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {c}" for c, dtype in self.types.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)


_AUDIT_COLUMNS = {"create_dt": TIME, "update_dt": TIME}
VALIDITY_COLUMNS = {
    "effective_from": TIME,
    "effective_to": TIME,
    "deleted_flg": "string",
}

_ACCOUNT_COLUMNS = {"account": "string", "valid_to": "date", "client": "string"}
_CARD_COLUMNS = {"card_num": "string", "account": "string"}
_CLIENT_COLUMNS = {
    "client_id": "string",
    "last_name": "string",
    "first_name": "string",
    "patronymic": "string",
    "date_of_birth": "date",
    "passport_num": "string",
    "passport_valid_to": "date",
    "phone": "string",
}
_TERMINAL_COLUMNS = {
    "terminal_id": "string",
    "terminal_type": "string",
    "terminal_city": "string",
    "terminal_address": "string",
}

# Columns of a transaction file, in file order.
TRANSACTION_COLUMNS = {
    "transaction_id": "string",
    "transaction_date": TIME,
    "amount": MONEY,
    "card_num": "string",
    "oper_type": "string",
    "oper_result": "string",
    "terminal": "string",
}

# Report columns for each alert. `fio` is the full name: family, given and patronymic.
REPORT_COLUMNS = {
    "event_dt": TIME,
    "passport": "string",
    "fio": "string",
    "phone": "string",
    "event_type": "string",
    "report_dt": "date",
}

SRC_ACCOUNTS = Table("src_accounts", _ACCOUNT_COLUMNS | _AUDIT_COLUMNS)
SRC_CARDS = Table("src_cards", _CARD_COLUMNS | _AUDIT_COLUMNS)
SRC_CLIENTS = Table("src_clients", _CLIENT_COLUMNS | _AUDIT_COLUMNS)
SRC_TERMINALS = Table("src_terminals", _TERMINAL_COLUMNS | _AUDIT_COLUMNS)

ACCOUNTS_HIST = Table("accounts_hist", _ACCOUNT_COLUMNS | VALIDITY_COLUMNS)
CARDS_HIST = Table("cards_hist", _CARD_COLUMNS | VALIDITY_COLUMNS)
CLIENTS_HIST = Table("clients_hist", _CLIENT_COLUMNS | VALIDITY_COLUMNS)
TERMINALS_HIST = Table("terminals_hist", _TERMINAL_COLUMNS | VALIDITY_COLUMNS)

TRANSACTIONS = Table(
    "fact_transactions",
    TRANSACTION_COLUMNS | {"file_date": "date", "confirmed_fraud": "boolean"},
    day_column="file_date",
)
BLACKLIST = Table("fact_blacklist", {"entry_date": "date", "passport_num": "string"})

LANDING_FILES = Table(
    "landing_files", {"file_path": "string", "modified_at": TIME, "content": "binary"}
)
LOAD_MARKS = Table(
    "load_marks",
    {"schema_name": "string", "table_name": "string", "max_update_dt": TIME},
)

ALERTS = Table(
    "fraud_alerts",
    {"transaction_id": "string"} | REPORT_COLUMNS,
    day_column="report_dt",
)
REPORT = Table(
    "rep_fraud", {"run_date": "date"} | REPORT_COLUMNS, day_column="report_dt"
)
# Consumer-facing report schema, without the `run_date` on which each row was published.
PUBLISHED_REPORT = Table(REPORT.name, REPORT_COLUMNS, REPORT.day_column)
