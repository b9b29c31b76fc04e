"""Scheduled jobs: extraction, incremental refreshes, warehouse loads and the nightly pipeline."""
