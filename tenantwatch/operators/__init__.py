"""DataFrame -> DataFrame operators: column handling, joins and aggregates."""
