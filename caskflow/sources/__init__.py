"""Reading, cleaning and landing the six raw extracts, and writing results."""

from caskflow.sources.landing import (
    SOURCE_NAMES, Sources, clean_source, load_sources, read_raw,
)

__all__ = ["SOURCE_NAMES", "Sources", "clean_source", "load_sources", "read_raw"]
