"""Shared column expressions for timestamps, SCD2 versions and card transactions."""
