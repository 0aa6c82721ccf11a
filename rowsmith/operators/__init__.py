"""DataFrame -> DataFrame operators: relational, aggregates, text, metrics, windows, sketches, UDFs."""
