"""Structured Streaming jobs over arriving extract files.

Each job reads a folder where extract files land (the file source tracks which files it has
processed in its checkpoint), applies the landing rules, and writes through foreachBatch
into per-batch folders named by batch id. A replayed batch overwrites its own folder, so a
restart neither loses nor repeats rows."""
