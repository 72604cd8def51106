"""tallyhouse: a Spark-native retail warehouse.

Raw retail extracts (customers, stores, employees, products, discounts and
invoice lines) land as all-text Parquet *bronze* tables, are typed and keyed
into six dimensions, a product-size bridge and a sales fact (*silver*), and
are reconciled by row counts into an append-only, day-partitioned audit log.

Every step is a DataFrame-in, DataFrame-out function so that Catalyst plans,
prunes and pipelines the work; nothing is collected to the driver except
schema metadata and per-table counts.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
