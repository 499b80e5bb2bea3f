"""Load, audit and query the SCD2 history tables for accounts, cards, clients and terminals."""
