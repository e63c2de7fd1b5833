"""Table schemas, readers, sinks and the lake layout."""
