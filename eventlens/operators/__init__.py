"""DataFrame-in, DataFrame-out operators: windows, running aggregates, joins,
top-N, sessions, stateful reports, approximate summaries and user hooks."""
