"""Product dimension: price cleaning, barcode merge, catalog and expiry urgency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.cleaning import clean_barcode, parse_price
from cartwise.functions.dates import parse_expiry, urgency


def price_median(products: DataFrame) -> DataFrame:
    """One-row table with the exact median of every parsable product price.

    Spark's exact ``percentile`` keeps one counter per distinct price, merged
    from per-partition partial maps, so its state grows with the number of
    distinct prices rather than with the table.
    """
    return (products.select(parse_price("price").alias("p")).where(F.col("p").isNotNull())
            .agg(F.percentile(F.col("p"), F.lit(0.5)).alias("median_price")))


def clean_product_prices(products: DataFrame) -> DataFrame:
    """Parsed price of every product row, unparsable prices filled with the median."""
    parsed = products.select("id", "barcode", parse_price("price").alias("parsed_price"))
    med = price_median(products)
    return (parsed.crossJoin(F.broadcast(med))  # one-row table
            .select("id", "barcode", "parsed_price",
                    F.coalesce("parsed_price", "median_price").alias("price_da"),
                    F.col("parsed_price").isNull().alias("price_imputed")))


def product_lookup(products: DataFrame) -> DataFrame:
    """Latest listing per cleaned barcode (largest product id wins).

    Columns: barcode, product_id, name, category_name, allergens_raw, price_raw,
    expiration_date, stock, is_available.  Null barcodes are left out.
    """
    keyed = products.where(F.col("barcode").isNotNull()).withColumn("bc", clean_barcode("barcode"))
    latest = keyed.groupBy("bc").agg(F.max_by(
        F.struct("id", "name", "category_name", "allergens", "price", "expiration_date",
                 "stock", "is_available"), F.col("id")).alias("p"))
    return latest.select(F.col("bc").alias("barcode"), F.col("p.id").alias("product_id"),
                         "p.name", "p.category_name", F.col("p.allergens").alias("allergens_raw"),
                         F.col("p.price").alias("price_raw"), "p.expiration_date", "p.stock",
                         "p.is_available")


def merge_products_by_barcode(products: DataFrame) -> DataFrame:
    """Product dimension keyed by cleaned barcode with cleaned price and expiry."""
    med = price_median(products)
    return (product_lookup(products).crossJoin(F.broadcast(med))  # one-row table
            .select("barcode", "product_id", "name", "category_name",
                    F.coalesce("allergens_raw", F.lit("none")).alias("allergens"),
                    F.coalesce(parse_price("price_raw"), F.col("median_price")).alias("price_da"),
                    parse_expiry(F.col("expiration_date")).alias("expiry_date"),
                    "stock", "is_available"))


def build_catalog(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product seen in the log, enriched from the product export.

    Name, category, ingredients and barcode come from the product's log row
    with the smallest id (``min_by`` aggregates partially on each partition,
    so a hugely popular product costs one small state per partition).  The
    barcode lookup adds expiry text, cleaned price (median fill), allergens
    ('none' when missing), stock and availability.
    """
    first = (interactions.groupBy("product_id")
             .agg(F.min_by(F.struct("product_name", "category", "ingredients", "barcode"),
                           F.col("id")).alias("r"))
             .select("product_id", F.col("r.product_name").alias("name"),
                     F.col("r.category").alias("category"), F.col("r.ingredients").alias("ingredients"),
                     clean_barcode(F.col("r.barcode")).alias("barcode")))
    lookup = product_lookup(products).select(
        F.col("barcode").alias("lk_barcode"), "expiration_date", "allergens_raw", "price_raw",
        "stock", "is_available")
    med = price_median(products)
    joined = first.join(lookup, first["barcode"] == lookup["lk_barcode"], "left")
    return (joined.crossJoin(F.broadcast(med))  # one-row table
            .select("product_id", "name", "category", "ingredients", "barcode",
                    "expiration_date",
                    F.coalesce(parse_price("price_raw"), F.col("median_price")).alias("price_da"),
                    F.coalesce("allergens_raw", F.lit("none")).alias("allergens"),
                    "stock", "is_available"))


def as_of_date(value) -> F.Column:
    """A date literal from a ``date``/``datetime``/ISO text, or a date column."""
    if isinstance(value, F.Column):
        return F.to_date(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return F.lit(value)


def expiry_urgency(catalog: DataFrame, as_of="2025-05-01") -> DataFrame:
    """Expiry date, days left and urgency d_i per catalog product at ``as_of``."""
    exp = parse_expiry(F.col("expiration_date"))
    days = F.datediff(exp, as_of_date(as_of))
    return catalog.select("product_id", exp.alias("expiry_date"),
                          days.cast("int").alias("days_left"), urgency(days).alias("d_i"))
