"""Analytical reports for fraud investigation and rule tuning."""
