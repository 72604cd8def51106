"""Declared tables: names, schemas and layouts of bronze, silver and the audit log.

A `TableSpec` carries what a sink needs to create and write a table: its
namespace, schema, an optional day partitioning (by a timestamp column, or by
the day rows were loaded) and an optional ordered clustering column list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PARTITION_COLUMN = "partition_date"


@dataclass(frozen=True)
class Partitioning:
    """Day partitioning: ``kind`` is 'TIME' (day of ``column``) or 'INGESTION' (load day)."""

    kind: str
    column: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in ("TIME", "INGESTION"):
            raise ValueError(f"unknown partitioning type {self.kind!r}; use 'TIME' or 'INGESTION'")
        if self.kind == "TIME" and not self.column:
            raise ValueError("TIME partitioning needs a column")


@dataclass(frozen=True)
class TableSpec:
    name: str
    namespace: str
    schema: StructType
    partitioning: Partitioning | None = None
    clustering: tuple[str, ...] = field(default_factory=tuple)

    @property
    def qualified(self) -> str:
        return f"`{self.namespace}`.`{self.name}`"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def text_schema(columns: Sequence[str], required: Sequence[str] = ()) -> StructType:
    return StructType([StructField(c, StringType(), c not in required) for c in columns])


def typed_schema(columns: Sequence[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(c, t, True) for c, t in columns])


BRONZE_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "name", "email", "telephone", "city", "country", "gender", "date_of_birth", "job_title"),
    "stores": ("store_id", "country", "city", "store_name", "number_of_employees", "zip_code", "latitude", "longitude"),
    "employees": ("employee_id", "store_id", "name", "position"),
    "products": (
        "product_id", "category", "sub_category", "description_pt", "description_de", "description_fr",
        "description_es", "description_en", "description_zh", "color", "sizes", "production_cost",
    ),
    "discounts": ("discont", "description", "start", "end"),
    "invoice_lines": (
        "invoice_id", "line", "customer_id", "product_id", "size", "discount", "store_id", "employee_id", "color",
        "date", "quantity", "unit_price", "payment_method", "transaction_type", "sku", "currency",
        "currency_symbol", "invoice_total", "line_total",
    ),
}

BRONZE_TABLES: tuple[str, ...] = tuple(BRONZE_COLUMNS)


Layout = tuple[Partitioning | None, tuple[str, ...]]


def bronze_specs(namespace: str = "bronze", layouts: dict[str, Layout] | None = None) -> dict[str, TableSpec]:
    """All-text bronze tables, one per extract; ``layouts`` as for `silver_specs`."""
    layouts = layouts or {}
    return {name: TableSpec(name, namespace, text_schema(cols), *layouts.get(name, (None, ())))
            for name, cols in BRONZE_COLUMNS.items()}


S, L, D, DT, TS = StringType(), LongType(), DoubleType(), DateType(), TimestampNTZType()

SILVER_SCHEMAS: dict[str, StructType] = {
    "customers": typed_schema([(c, S) for c in (
        "id", "name", "email", "telephone", "city", "country", "gender", "date_of_birth", "job_title")]),
    "stores": typed_schema([
        ("id", S), ("country", S), ("city", S), ("store_name", S), ("number_of_employees", L),
        ("zip_code", S), ("latitude", S), ("longitude", S)]),
    "products": typed_schema([(c, S) for c in (
        "id", "category", "sub_category", "description_pt", "description_de", "description_fr",
        "description_es", "description_en", "description_zh", "color")] + [("production_cost", D)]),
    "sizes": typed_schema([("id", S), ("size", S)]),
    "discounts": typed_schema([
        ("id", S), ("discount", D), ("description", S), ("start_date", DT), ("end_date", DT), ("is_current", S)]),
    "employees": typed_schema([("id", S), ("store_id", S), ("name", S), ("position", S)]),
    "product_size": typed_schema([("product_id", S), ("size_id", S)]),
    "transactions": typed_schema([
        ("invoice_id", S), ("line", L), ("customer_id", S), ("product_id", S), ("size_id", S),
        ("discount_id", S), ("store_id", S), ("employee_id", S), ("color", S), ("date", TS), ("quantity", L),
        ("unit_price", D), ("payment_method", S), ("transaction_type", S), ("sku", S), ("currency", S),
        ("currency_symbol", S), ("invoice_total", D), ("line_total", D)]),
}

# Publish order: dimensions before the bridge and the fact that refer to them.
SILVER_TABLES: tuple[str, ...] = (
    "customers", "stores", "products", "sizes", "discounts", "employees", "product_size", "transactions",
)


# A layout for large warehouses: the fact partitioned by sale day, clustered by
# store then customer, so day filters prune partitions and store filters skip files.
FACT_BY_DAY: dict[str, Layout] = {"transactions": (Partitioning("TIME", "date"), ("store_id", "customer_id"))}


def silver_specs(namespace: str = "silver", layouts: dict[str, Layout] | None = None) -> dict[str, TableSpec]:
    """Silver table specs; ``layouts`` maps a table to (partitioning, clustering columns)."""
    layouts = layouts or {}
    return {name: TableSpec(name, namespace, SILVER_SCHEMAS[name], *layouts.get(name, (None, ())))
            for name in SILVER_TABLES}


RECONCILIATION_SCHEMA = typed_schema([
    ("table_name", S), ("source_rows", L), ("target_rows", L), ("match_status", S),
    ("load_date", TS), ("run_id", S)])


def reconciliation_spec(namespace: str = "reconcile", name: str = "reconciliation_log") -> TableSpec:
    """The append-only audit log, partitioned by the day of ``load_date``."""
    return TableSpec(name, namespace, RECONCILIATION_SCHEMA, Partitioning("TIME", "load_date"))
