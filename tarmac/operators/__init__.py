"""DataFrame operators: cleaning, punctuality, taxi times, cancellations,
ranking, data quality, approximate statistics and lookups."""
