"""The silver build: six bronze tables into six dimensions, a bridge and a fact.

Each dimension is built in tiers, as lazy DataFrames:

* **t1** cleans column names, renames and types (strict casts: bad text fails);
* **t2/t3** deduplicate where the table asks for it and add the surrogate key,
  keeping the natural key for the lookups that follow (the *keyed* stage);
* **t4** drops the natural key (the *published* shape).

Keys are content hashes (`tallyhouse.functions.keys`), so the fact built in
another job resolves to the same ids as the published dimensions.  The fact
resolves six natural keys with left lookups; the discount lookup matches the
numeric rate and a range holding the sale's day, keeping every match.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.casts import calendar_day, strict_bigint, strict_date, strict_datetime, strict_double
from tallyhouse.functions.keys import with_surrogate_key
from tallyhouse.functions.names import normalize_column_names
from tallyhouse.functions.stringify import stringify_inferred_tables
from tallyhouse.functions.text import trim_unicode
from tallyhouse.operators.dedup import distinct_rows
from tallyhouse.operators.joins import (
    bridge,
    explode_tokens,
    frequent_keys,
    has_at_most,
    interval_lookup,
    left_lookup,
    month_number,
    range_months,
    swap_key,
)
from tallyhouse.operators.partitioning import spread_thin_input
from tallyhouse.operators.project import publish_columns, rename_columns
from tallyhouse.operators.sizes import DEFAULT_BROADCAST_ROWS, SideSize, choose_broadcasts, measure_sizes
from tallyhouse.operators.window import flag_newest
from tallyhouse.specs import BRONZE_COLUMNS, SILVER_SCHEMAS

SALES = "invoice_lines"

# First-tier rename maps, by cleaned bronze name.  Only discounts renames.
RENAMES: dict[str, dict[str, str]] = {name: {c: c for c in cols} for name, cols in BRONZE_COLUMNS.items()}
RENAMES["discounts"] = {"discont": "discount", "description": "description", "start": "start_date", "end": "end_date"}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Clean the column names of a bronze table and apply its rename map."""
    return rename_columns(normalize_column_names(df), RENAMES[table])


# ---------------------------------------------------------------- first tier


def customers_t1(customers: DataFrame) -> DataFrame:
    return conform(customers, "customers")


def stores_t1(stores: DataFrame) -> DataFrame:
    t1 = conform(stores, "stores")
    return t1.withColumn("number_of_employees", strict_bigint("number_of_employees", "stores.number_of_employees"))


def employees_t1(employees: DataFrame) -> DataFrame:
    return conform(employees, "employees")


def products_t1(products: DataFrame) -> DataFrame:
    t1 = conform(products, "products")
    return t1.withColumn("production_cost", strict_double("production_cost", "products.production_cost"))


def discounts_t1(discounts: DataFrame) -> DataFrame:
    t1 = conform(discounts, "discounts")
    return t1.select(
        strict_double("discount", "discounts.discont").alias("discount"),
        "description",
        strict_date("start_date", "discounts.start").alias("start_date"),
        strict_date("end_date", "discounts.end").alias("end_date"),
    )


def sales_t1(lines: DataFrame) -> DataFrame:
    """Typed invoice lines: the fact's columns before the key lookups, plus ``size`` and ``rate``."""
    return typed_sales(conform(spread_thin_input(lines), SALES))


def typed_sales(t: DataFrame) -> DataFrame:
    """`sales_t1` of lines that already have clean column names."""
    return t.select(
        "invoice_id",
        strict_bigint("line", "invoice_lines.line").alias("line"),
        "customer_id",
        "product_id",
        "size",
        strict_double("discount", "invoice_lines.discount").alias("rate"),
        "store_id",
        "employee_id",
        "color",
        strict_datetime("date", "invoice_lines.date").alias("date"),
        strict_bigint("quantity", "invoice_lines.quantity").alias("quantity"),
        strict_double("unit_price", "invoice_lines.unit_price").alias("unit_price"),
        "payment_method",
        "transaction_type",
        "sku",
        "currency",
        "currency_symbol",
        strict_double("invoice_total", "invoice_lines.invoice_total").alias("invoice_total"),
        strict_double("line_total", "invoice_lines.line_total").alias("line_total"),
    )


# ---------------------------------------------------------------- keyed stages


def keyed_customers(customers: DataFrame, salt: str = "") -> DataFrame:
    """Every customers row, repeats kept, each with its own id."""
    return with_surrogate_key(customers_t1(customers), "customers", salt)


def keyed_stores(stores: DataFrame, salt: str = "") -> DataFrame:
    return with_surrogate_key(stores_t1(stores), "stores", salt)


PRODUCT_ATTRIBUTES = [f.name for f in SILVER_SCHEMAS["products"].fields if f.name != "id"]


def keyed_products(products: DataFrame, salt: str = "") -> DataFrame:
    """Products without sizes, deduplicated over product_id and the ten attributes."""
    unique = distinct_rows(products_t1(products), ["product_id", *PRODUCT_ATTRIBUTES])
    return with_surrogate_key(unique, "products", salt, distinct_rows=True)


def size_tokens(products: DataFrame) -> DataFrame:
    """(product_id, size) for every token of every products row, trimmed, repeats kept."""
    raw = explode_tokens(conform(products, "products"), ["product_id"], "sizes", "size")
    return raw.select("product_id", trim_unicode("size").alias("size"))


def keyed_sizes(products: DataFrame, salt: str = "") -> DataFrame:
    return with_surrogate_key(distinct_rows(size_tokens(products), ["size"]), "sizes", salt, distinct_rows=True)


def keyed_discounts(discounts: DataFrame, salt: str = "", small: bool | None = None) -> DataFrame:
    """Distinct (rate, description, start, end) campaigns, keyed and flagged when newest of their rate.

    ``small`` says whether bronze discounts fit a broadcast, if already known.
    """
    unique = distinct_rows(discounts_t1(discounts))
    keyed = with_surrogate_key(unique, "discounts", salt, distinct_rows=True)
    # No more campaigns than bronze rows: counting the scan bounds the per-rate maxima.
    if small is None:
        small = has_at_most(discounts, DEFAULT_BROADCAST_ROWS)
    return flag_newest(keyed, ["discount"], ["start_date", "end_date"], "is_current", fits=small)


def keyed_employees(
    employees: DataFrame, stores_keyed: DataFrame, salt: str = "", stores_fit: bool | None = None
) -> DataFrame:
    """Employees with the store's surrogate in store_id; employees of unknown stores are dropped.

    ``stores_fit`` is the broadcast verdict for the keyed stores, if known.
    """
    swapped = swap_key(employees_t1(employees), stores_keyed, "store_id", "store_id", "id", fits=stores_fit)
    return with_surrogate_key(swapped, "employees", salt)


LOOKUP_KEYS = {"customers": "customer_id", "stores": "store_id", "products": "product_id", "sizes": "size",
               "discounts": "discount", "employees": "employee_id"}
DIMENSIONS = tuple(LOOKUP_KEYS)


@dataclass
class KeyedDimensions:
    """Keyed stages: surrogate ``id`` plus the natural key the lookups need.

    ``sizes`` are the sizes of the lookup sides, or upper bounds of them: one for each dimension,
    and ``campaign_months`` for the months that discounts touch.  Without them, the
    dimensions themselves are counted when first asked.
    """

    customers: DataFrame
    stores: DataFrame
    products: DataFrame
    sizes: DataFrame
    discounts: DataFrame
    employees: DataFrame
    side_sizes: dict[str, SideSize] = field(default_factory=dict)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DIMENSIONS}

    def fits(self, *names: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> dict[str, bool]:
        """Which of the named sides to broadcast in a plan that looks all of them up."""
        missing = {name: campaign_months(self.discounts) if name == "campaign_months"
                   else getattr(self, name).select(LOOKUP_KEYS[name])
                   for name in names if name not in self.side_sizes}
        self.side_sizes |= measure_sizes(missing)
        return choose_broadcasts({name: self.side_sizes[name] for name in names}, max_rows)


def months_touched(start: str, end: str) -> Column:
    """How many months a range touches; 0 if it has no start or end, or ends before it starts."""
    months = month_number(F.col(end)) - month_number(F.col(start)) + 1
    return F.when(F.col(start) <= F.col(end), months).otherwise(0)


def campaign_months(discounts: DataFrame) -> DataFrame:
    """One row for each month that a discount's range touches."""
    return range_months(discounts, "start_date", "end_date").select("_month")


def bronze_sizes(bronze: Mapping[str, DataFrame]) -> dict[str, SideSize]:
    """Upper bounds of all lookup sides, from one job that reads only bronze keys, sizes and ranges.

    Keyed customers, stores and products have no more rows than their bronze tables, and
    employees as many as meet a store.  Sizes and campaigns are deduplicated first:
    a bound taken before could be far larger than the few distinct values and refuse a
    broadcast on a heavily skewed key.
    """
    keys = {name: conform(bronze[name], name).select(LOOKUP_KEYS[name])
            for name in ("customers", "stores", "products")}
    employees = conform(bronze["employees"], "employees").select("employee_id", "store_id")
    return measure_sizes(keys | {
        "employees": employees.join(keys["stores"], "store_id").select("employee_id"),
        "sizes": size_tokens(bronze["products"]).select("size").distinct(),
        "campaign_months": campaign_months(distinct_rows(discounts_t1(bronze["discounts"]))),
        "discounts": conform(bronze["discounts"], "discounts").select("discount")})


def keyed_dimensions(bronze: Mapping[str, DataFrame], salt: str = "") -> KeyedDimensions:
    """The six keyed dimensions of a bronze set, lazily, with the sizes of their lookup sides."""
    side_sizes = bronze_sizes(bronze)
    small = choose_broadcasts({name: side_sizes[name] for name in ("stores", "discounts")})
    stores = keyed_stores(bronze["stores"], salt)
    return KeyedDimensions(
        customers=keyed_customers(bronze["customers"], salt),
        stores=stores,
        products=keyed_products(bronze["products"], salt),
        sizes=keyed_sizes(bronze["products"], salt),
        discounts=keyed_discounts(bronze["discounts"], salt, small["discounts"]),
        employees=keyed_employees(bronze["employees"], stores, salt, stores_fit=small["stores"]),
        side_sizes=side_sizes,
    )


# ---------------------------------------------------------------- published shapes


def published(table: str, keyed: DataFrame) -> DataFrame:
    """A keyed stage in its published column list (natural key dropped)."""
    cols = [f.name for f in SILVER_SCHEMAS[table].fields]
    return publish_columns(keyed, cols[0], cols[1:])


def product_size(products: DataFrame, products_keyed: DataFrame, sizes_keyed: DataFrame,
                 fits: dict[str, bool] | None = None) -> DataFrame:
    """Distinct (product id, size id) pairs from every products row's size list.

    Natural pairs are deduplicated before the two inner joins, so repeated
    products rows and repeated tokens cost nothing downstream.  Unless ``fits`` says which of
    products and sizes to broadcast, their natural keys are counted, so surrogate keys are
    computed only for the joins.
    """
    if fits is None:
        fits = choose_broadcasts(measure_sizes({
            "products": conform(products, "products").select("product_id"),
            "sizes": size_tokens(products).select("size").distinct()}))
    pairs = distinct_rows(size_tokens(products))
    resolved = bridge(pairs, "product_id", "size", products_keyed, "product_id", sizes_keyed, "size",
                      "product_id", "size_id", fits=(fits["products"], fits["sizes"]))
    return distinct_rows(resolved)


def transactions(lines: DataFrame, dims: KeyedDimensions, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The sales fact: typed lines with six natural keys swapped for surrogate keys.

    Never loses a line; a key matching several dimension rows repeats it.
    Lookup sides are broadcast, smallest first, while their sizes fit together; larger ones are
    shuffle-joined, with skewed keys split by adaptive execution.
    """
    fits = dims.fits("customers", "products", "stores", "employees", "sizes", "campaign_months",
                     max_rows=max_broadcast_rows)
    shuffled = [LOOKUP_KEYS[name] for name in DIMENSIONS if not fits.get(name, True)]
    frequent = frequent_keys(conform(lines, SALES), shuffled)
    t = sales_t1(lines)
    t = left_lookup(t, dims.customers, "customer_id", "customer_id", [("id", "_customer_sid")], fits=fits["customers"],
                    frequent=frequent.get("customer_id"))
    t = left_lookup(t, dims.products, "product_id", "product_id", [("id", "_product_sid")], fits=fits["products"],
                    frequent=frequent.get("product_id"))
    t = left_lookup(t, dims.stores, "store_id", "store_id", [("id", "_store_sid")], fits=fits["stores"],
                    frequent=frequent.get("store_id"))
    t = left_lookup(t, dims.employees, "employee_id", "employee_id", [("id", "_employee_sid")], fits=fits["employees"],
                    frequent=frequent.get("employee_id"))
    t = left_lookup(t, dims.sizes, "size", "size", [("id", "_size_sid")], fits=fits["sizes"],
                    frequent=frequent.get("size"))
    t = interval_lookup(t, F.col("rate"), calendar_day(F.col("date")), dims.discounts, "discount",
                        "start_date", "end_date", [("id", "_discount_sid")], fits=fits["campaign_months"])
    return t.select(
        "invoice_id", "line",
        F.col("_customer_sid").alias("customer_id"),
        F.col("_product_sid").alias("product_id"),
        F.col("_size_sid").alias("size_id"),
        F.col("_discount_sid").alias("discount_id"),
        F.col("_store_sid").alias("store_id"),
        F.col("_employee_sid").alias("employee_id"),
        "color", "date", "quantity", "unit_price", "payment_method", "transaction_type", "sku", "currency",
        "currency_symbol", "invoice_total", "line_total",
    )


def with_inferred_values(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Bronze rewritten as a type-inferring landing step prints it (see `stringify_inferred`)."""
    return stringify_inferred_tables(dict(bronze))


def build_silver(
    bronze: Mapping[str, DataFrame],
    salt: str = "",
    dims: KeyedDimensions | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> dict[str, DataFrame]:
    """All eight silver tables, lazily, in publish order.

    Pass ``dims`` to build from keyed stages that were already written.
    ``max_broadcast_rows`` bounds the lookup sides the fact may broadcast.
    """
    dims = dims or keyed_dimensions(bronze, salt)
    return {
        "customers": published("customers", dims.customers),
        "stores": published("stores", dims.stores),
        "products": published("products", dims.products),
        "sizes": published("sizes", dims.sizes),
        "discounts": published("discounts", dims.discounts),
        "employees": published("employees", dims.employees),
        "product_size": product_size(bronze["products"], dims.products, dims.sizes, dims.fits("products", "sizes")),
        "transactions": transactions(bronze[SALES], dims, max_broadcast_rows),
    }
