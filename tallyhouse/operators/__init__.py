"""Table operators: projections, deduplication, ranking, lookups, unnesting and spreading thin inputs."""
