"""Multi-step jobs that write tables: landing, full rebuild, the analysis suite and the
incremental summary refresh."""
