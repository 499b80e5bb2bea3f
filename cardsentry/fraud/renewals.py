"""Find false-positive expiry alerts caused by renewals missing from the history tables.

The standard loads track only an account's client and a client's passport number. Extending the
expiry date of the same account or passport creates no version, so the rules use the stale date.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, lit, struct

from cardsentry.fraud.rules import ExpiredAccount, ExpiredPassport
from cardsentry.fraud.screening import RuleEngine
from cardsentry.functions.versions import OPEN_END
from cardsentry.history.dimensions import ACCOUNTS, CLIENTS
from cardsentry.operators.joins import lookup, null_safe_anti_join
from cardsentry.schemas import Table
from cardsentry.session import materialize
from cardsentry.sources.tables import TableSource

_EXPIRY_COLUMNS = {
    ACCOUNTS.history: (ACCOUNTS, "valid_to"),
    CLIENTS.history: (CLIENTS, "passport_valid_to"),
}


@dataclass(frozen=True)
class RenewedExpiryTables:
    """A wrapper around `tables` that extends expiry dates to their current source values.

    A version is renewed only if the source row matches it on the key and tracked columns. The
    comparison is null-safe, as in a load.
    """

    tables: TableSource

    def read(self, table: Table) -> DataFrame:
        df = self.tables.read(table)
        if table not in _EXPIRY_COLUMNS:
            return df
        dimension, expiry_column = _EXPIRY_COLUMNS[table]
        join_key = struct(dimension.key, *dimension.tracked).alias("_document")
        renewed_to = coalesce(expiry_column, lit(OPEN_END.date())).alias("_renewed_to")
        source = self.tables.read(dimension.source).select(join_key, renewed_to)
        joined = lookup(df.select("*", join_key), source, "_document", "left").drop(
            "_document"
        )
        return joined.withColumn(
            expiry_column, greatest(expiry_column, "_renewed_to")
        ).drop("_renewed_to")


def find_stale_expiry_alerts(tables: TableSource) -> DataFrame:
    """Return the expired-passport and expired-account alerts that renewed dates would not raise."""
    rules = [ExpiredPassport(), ExpiredAccount()]
    alerts = materialize(
        RuleEngine(tables, rules).alerts(keep=["card_num", "transaction_date"])
    )
    # A renewal can only remove alerts, so only the flagged transactions are screened again.
    confirmed_alerts = RuleEngine(RenewedExpiryTables(tables), rules).alerts(alerts)
    return null_safe_anti_join(
        alerts.select(*confirmed_alerts.columns), confirmed_alerts
    )
