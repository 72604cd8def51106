"""Reports on what was sold: campaigns, stores by month, returning customers and invoice totals.

Each takes bronze invoice lines and types only the columns it reads, with the sales
fact's strict casts.  All of them aggregate before they shuffle, so a busy store or the
walk-in customer costs a few rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.casts import calendar_day, strict_datetime, strict_double
from tallyhouse.operators.dedup import distinct_rows
from tallyhouse.operators.joins import bounded_broadcast, in_interval, interval_side, month_number
from tallyhouse.operators.partitioning import spread_thin_input
from tallyhouse.plans.silver import SALES, conform, discounts_t1, typed_sales

TOTAL_TOLERANCE = 0.005


def _total(amount: Column, kind: str) -> Column:
    """The sum of ``amount`` over lines of one transaction type; 0 if there is none."""
    return F.coalesce(F.sum(F.when(F.col("transaction_type") == kind, amount)), F.lit(0.0))


def distinct_sales(lines: DataFrame, *columns: str) -> DataFrame:
    """Typed lines, identical ones once, that are NULL in all but the named bronze columns.

    A digest of all its values stands for a line, so only it and the named columns
    get shuffled and held in memory.
    """
    lines = conform(spread_thin_input(lines), SALES)
    digest = F.unhex(F.md5(F.to_json(F.array(*lines.columns)))).alias("_digest")
    unique = lines.select(digest, *columns).distinct()
    return typed_sales(unique.select(*[
        c if c in columns else F.lit(None).cast("string").alias(c) for c in lines.columns]))


def promotion_results(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """What each campaign sold, took back and gave away, per currency of its lines.

    A line counts in full in every campaign of its rate whose dates hold its day;
    identical lines count once.  A campaign without lines has one row of zeros.
    """
    campaigns = distinct_rows(discounts_t1(discounts)).withColumn("campaign", F.struct("*"))
    side = bounded_broadcast(interval_side(
        campaigns, "discount", "start_date", "end_date", [("campaign", "campaign")]))
    sales = distinct_sales(lines, "invoice_id", "discount", "date", "quantity", "unit_price", "line_total",
                           "transaction_type", "currency")
    given = F.col("quantity") * F.col("unit_price") - F.col("line_total")
    results = (sales.join(side, in_interval(F.col("rate"), calendar_day(F.col("date")), side))
               .groupBy("campaign", "currency")
               .agg(F.countDistinct("invoice_id").alias("invoices"),
                    _total(F.col("line_total"), "Sale").alias("sales"),
                    _total(F.col("line_total"), "Return").alias("returns"),
                    _total(given, "Sale").alias("discount_given")))
    amounts = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("sales", "returns", "discount_given")]
    return campaigns.join(results, "campaign", "left").select(
        "discount", "description", "start_date", "end_date", "currency",
        F.coalesce("invoices", F.lit(0)).alias("invoices"), *amounts)


def store_sales_monthly(lines: DataFrame) -> DataFrame:
    """Monthly sales and returns of each store and currency, next to the sales of a year earlier.

    Identical lines count once; lines without a date are left out.
    """
    sales = distinct_sales(lines, "store_id", "date", "currency", "invoice_id", "transaction_type", "line_total") \
        .where("date IS NOT NULL")
    month = F.trunc(calendar_day(F.col("date")), "month").alias("month")
    monthly = sales.groupBy("store_id", month, "currency").agg(
        F.countDistinct("invoice_id").alias("invoices"),
        _total(F.col("line_total"), "Sale").alias("sales"),
        _total(F.col("line_total"), "Return").alias("returns"))
    year_before = (Window.partitionBy("store_id", "currency").orderBy(month_number(F.col("month")))
                   .rangeBetween(-12, -12))
    return monthly.withColumn("sales_year_before", F.first("sales").over(year_before))


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """How many customers first seen in a month buy again, by whole months later.

    A customer is held as the set of months with a purchase, so one shuffle by customer
    is enough and a customer with very many lines stays small.
    """
    lines = conform(spread_thin_input(lines), SALES).where("transaction_type = 'Sale' AND customer_id IS NOT NULL")
    month = F.trunc(calendar_day(strict_datetime("date", "invoice_lines.date")), "month")
    customers = lines.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = (month_number(F.col("month")) - month_number(F.col("cohort_month"))).alias("months_later")
    counts = active.groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("customers"))
    # All of a cohort buys in its first month, so that month has the cohort's size.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("customers") / size)


def _invoice_sums(lines: DataFrame) -> DataFrame:
    """Per invoice: whether every stated total is there and equals the sum of its lines."""
    stated, amount = F.col("_stated"), F.coalesce("_amount", F.lit(0.0))
    sums = lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(stated).alias("_known"), F.min(stated).alias("_least"),
        F.max(stated).alias("stated_total"), F.sum(amount).alias("lines_total"))

    def near(total: str) -> Column:
        return F.abs(F.col(total) - F.col("lines_total")) <= TOTAL_TOLERANCE

    agrees = (F.col("_known") == F.col("rows")) & near("_least") & near("stated_total")
    return sums.withColumn("agrees", F.coalesce(agrees, F.lit(False)))


def invoice_total_check(lines: DataFrame) -> DataFrame:
    """Invoices whose lines do not add up to the stated total, and whether repeated rows explain it.

    Sums are taken first over three columns; only the rows of invoices that do not
    agree are then compared in full.
    """
    lines = conform(spread_thin_input(lines), SALES)
    columns = lines.columns
    amounts = [strict_double("invoice_total", "invoice_lines.invoice_total").alias("_stated"),
               strict_double("line_total", "invoice_lines.line_total").alias("_amount")]
    wrong = _invoice_sums(lines.select("invoice_id", *amounts)).where("NOT agrees")
    suspects = bounded_broadcast(wrong.select(F.col("invoice_id").alias("_wrong")))
    unique = (lines.join(suspects, F.col("invoice_id").eqNullSafe(F.col("_wrong")), "left_semi")
              .select(*columns).distinct().select("invoice_id", *amounts))
    once = _invoice_sums(unique).select(
        F.col("invoice_id").alias("_once"), F.col("rows").alias("_distinct"), F.col("agrees").alias("_agrees_once"))
    repeated = F.col("rows") - F.col("_distinct")
    return wrong.join(once, F.col("invoice_id").eqNullSafe(F.col("_once"))).select(
        "invoice_id", "rows", repeated.alias("repeated_rows"), "stated_total",
        F.round("lines_total", 2).alias("lines_total"),
        (F.col("_agrees_once") & (repeated > 0)).alias("explained"))
