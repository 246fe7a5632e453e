"""Multi-stage jobs: landing, warehouse loads, incremental merges and the daily refresh."""
