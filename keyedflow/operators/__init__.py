"""DataFrame operators: decoding, latest-value tables, lookups, running and
windowed aggregates, event-time lateness and topic audits."""
