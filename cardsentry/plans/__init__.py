"""End-to-end data mart pipelines: feed ingestion, history loads, fraud rules and reporting."""
