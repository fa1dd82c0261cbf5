"""DataFrame operators: readings, running aggregates, windows, joins, reports, routing, word counts, sketches."""
