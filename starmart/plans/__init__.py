"""The jobs: ingest, star build, reports, dashboard datasets, history, quality, loads."""
