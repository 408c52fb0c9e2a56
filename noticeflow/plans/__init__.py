"""End-to-end jobs: ingest, alerts, comparison, classification, daily run."""
