"""Generic DataFrame operators: cleaning, joins, windows, ordering, profiling, sampling, metrics."""
