"""Multi-step jobs: the full rebuild, publishing, check suites and incremental refresh."""
