"""Person records on a partitioned message topic."""
