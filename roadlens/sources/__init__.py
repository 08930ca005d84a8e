"""Sources and sinks: stored tables, the paged object API, relational databases."""
