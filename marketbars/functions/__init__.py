"""Column expressions for value parsing, calendar keys, JSON, CSV and object keys."""
