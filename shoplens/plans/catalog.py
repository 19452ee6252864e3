"""The product catalog cleaning job and its intermediate views.

The scraped catalog arrives as raw CSV cells. The cleaning job types the
cells (missing-value tokens become null, each column gets one type), fills
numeric gaps with the column mean, then text gaps with the column mode,
removes exact copies, adds ``total_amount = initial_price * ratings_count``
and writes a CSV. The functions below expose each stage; the ``(spark,
tables_dir)`` functions run them over the stored ``catalog_listings`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import title_key
from shoplens.operators import clean, profile
from shoplens.session import fresh_work_dir
from shoplens.sources.csv import PLAIN_NUMBER, apply_types, read_csv, type_cells, write_csv
from shoplens.sources.tables import CATALOG_TABLE, read_table


# ---------------------------------------------------------------------------
# Stages over DataFrames
# ---------------------------------------------------------------------------

def fill_gaps(typed: DataFrame) -> DataFrame:
    """Mean filling of numeric columns, then mode filling of text columns."""
    return clean.fill_gaps(typed)


def clean_catalog(typed: DataFrame) -> DataFrame:
    """Fill, remove copies (after filling, so filling-made copies go too), derive."""
    filled = fill_gaps(typed)
    return clean.add_product(clean.drop_duplicates(filled),
                             "initial_price", "ratings_count", "total_amount")


def export_clean_catalog(spark: SparkSession, csv_in: str, csv_out: str) -> DataFrame:
    """The cleaning job from file to file; returns the written file read back.

    Reads ``csv_in`` (header, inferred types; the text is parsed once and the
    cells checkpointed for the several passes that follow), cleans it, writes ``csv_out``
    with a header and no index column, replacing earlier output, and returns
    the rows read back from ``csv_out`` with the written types.
    """
    cleaned = clean_catalog(read_csv(spark, csv_in, parse_once=True))
    write_csv(cleaned, csv_out)
    return read_csv(spark, csv_out, schema=cleaned.schema)


def csv_roundtrip(spark: SparkSession, typed: DataFrame, csv_out: str) -> DataFrame:
    """Write typed rows as CSV and read them back with the same types."""
    write_csv(typed, csv_out)
    return read_csv(spark, csv_out, schema=typed.schema)


def brand_rating_summary(cleaned: DataFrame) -> DataFrame:
    """Listings, mean rating and total rating count per exact brand."""
    return cleaned.groupBy("brand").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("rating").alias("avg_rating"),
        F.sum(F.col("ratings_count").cast("double")).alias("total_ratings"),
    )


def without_separators(text: Column) -> Column:
    """Number text without thousands separators, which stand before groups of three digits;
    other text, such as a decimal comma, is unchanged."""
    grouped = text.rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\z")
    return F.when(grouped, F.regexp_replace(text, ",", "")).otherwise(text)


def price_text_patterns(typed: DataFrame, column: str = "final_price") -> DataFrame:
    """Shapes of a price column's text, with counts and whether each shape parses.

    The shape replaces every digit with ``9`` (so ``1,234.50`` becomes
    ``9,999.99``); ``parses_without_separators`` tells whether values of that
    shape are plain numbers once thousands separators (commas) are removed.
    One aggregate per shape; ``example`` is the smallest value of the shape.
    """
    text = F.col(column)
    plain = without_separators(text).rlike(PLAIN_NUMBER)
    return (typed.where(text.isNotNull())
            .groupBy(F.regexp_replace(text, "[0-9]", "9").alias("pattern"))
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.bool_and(plain).alias("parses_without_separators"),
                 F.min(text).alias("example")))


def price_values(typed: DataFrame) -> DataFrame:
    """Final price as a number beside the initial price, and the discount share.

    ``final_price_value`` is the final price text with thousands separators
    (commas) removed, when that is a plain number, else null;
    ``discount_share`` is ``1 - final / initial`` when both are known and the
    initial price is positive. One row per typed row, copies kept.
    """
    text = without_separators(F.col("final_price").cast("string"))
    final = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    initial = F.col("initial_price")
    return typed.select(
        "sku", "initial_price", final.alias("final_price_value"),
        F.when((initial > 0) & final.isNotNull(), F.lit(1.0) - final / initial)
        .alias("discount_share"))


def near_duplicate_titles(typed: DataFrame) -> DataFrame:
    """Title keys shared by two or more different raw titles.

    Raw titles are first reduced to distinct values with their row counts, so
    the key is computed once per distinct title and the second aggregate only
    sees one row per raw title.
    """
    per_title = typed.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).alias("_rows"))
    keyed = per_title.withColumn("title_key", title_key("title"))
    return keyed.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("_rows").cast("long").alias("listings"),
    ).where(F.col("variants") >= 2)


SCRAPE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def current_products(typed: DataFrame) -> DataFrame:
    """One row per sku with the latest known value of every column.

    Columns are chosen one by one, so a value missing in the newest row comes from an older
    one. Rows without a real ``scraped_at`` are the oldest; of equally old values the smallest
    counts. A partial aggregate per sku, so a sku listed very often is collapsed before the
    shuffle.
    """
    scraped = F.col("scraped_at")
    real = scraped.rlike(SCRAPE_TIME) & scraped.try_cast("timestamp_ntz").isNotNull()
    digits = F.when(real, F.translate(scraped, "- :", "")).try_cast("bigint")  # these sort like the times
    age = -F.coalesce(digits, F.lit(-1))
    latest = [F.min(F.when(F.col(c).isNotNull(), F.struct(age.alias("age"), F.col(c).alias("value"))))["value"].alias(c)
              for c in typed.columns if c != "sku"]
    return typed.where(F.col("sku").isNotNull()).groupBy("sku").agg(*latest).select(typed.columns)


# ---------------------------------------------------------------------------
# Jobs over the stored catalog table
# ---------------------------------------------------------------------------

def typed_catalog(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Typed rows of the stored catalog cells; only ``columns`` are read, if any are named."""
    cells = read_table(spark, tables_dir, CATALOG_TABLE)
    return type_cells(cells.select(*columns) if columns else cells)


def catalog_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five typed rows ordered by every column in file order."""
    return profile.preview(typed_catalog(spark, tables_dir), 5)


def catalog_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the typed catalog."""
    return profile.shape(read_table(spark, tables_dir, CATALOG_TABLE))


def catalog_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, inferred type and non-null count of each catalog column."""
    return profile.column_profile(typed_catalog(spark, tables_dir))


def catalog_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per catalog column (tokens count as missing)."""
    return profile.null_counts(apply_types(read_table(spark, tables_dir, CATALOG_TABLE), {}))


def catalog_impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog with numeric gaps filled by column means."""
    return clean.impute_mean(typed_catalog(spark, tables_dir))


def catalog_impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog with text gaps filled by column modes."""
    return clean.impute_mode(typed_catalog(spark, tables_dir))


def catalog_drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct typed catalog row once."""
    return clean.drop_duplicates(typed_catalog(spark, tables_dir))


def catalog_duplicates_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after removing copies from the filled catalog."""
    return clean.duplicates_removed(fill_gaps(typed_catalog(spark, tables_dir)))


def catalog_selected_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, rating and final price of every filled catalog row."""
    return fill_gaps(typed_catalog(spark, tables_dir, "title", "rating", "final_price"))


def catalog_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric columns of the typed catalog."""
    return profile.select_by_type(typed_catalog(spark, tables_dir), "number")


def catalog_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text columns of the typed catalog."""
    return profile.select_by_type(typed_catalog(spark, tables_dir), "text")


def catalog_rating_above_four(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled catalog rows rated strictly above 4."""
    return fill_gaps(typed_catalog(spark, tables_dir)).where(F.col("rating") > 4)


def catalog_total_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, price, rating count and their product for every typed row."""
    typed = typed_catalog(spark, tables_dir, "title", "initial_price", "ratings_count")
    return clean.add_product(typed, "initial_price", "ratings_count", "total_amount").select(
        "title", "initial_price", "ratings_count", "total_amount")


def catalog_brand_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, mean rating and total rating count per brand of the cleaned catalog."""
    return brand_rating_summary(clean_catalog(typed_catalog(spark, tables_dir)))


def catalog_near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title keys shared by several raw titles of the typed catalog."""
    return near_duplicate_titles(typed_catalog(spark, tables_dir, "title"))


def catalog_current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every scraped product."""
    return current_products(typed_catalog(spark, tables_dir))


def catalog_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog written as CSV under the session's work folder and read back."""
    out = fresh_work_dir(spark, "catalog-roundtrip") + "/catalog.csv"
    return csv_roundtrip(spark, typed_catalog(spark, tables_dir), out)


def catalog_price_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text shapes of the typed catalog's final price, with counts and parseability."""
    return price_text_patterns(typed_catalog(spark, tables_dir, "final_price"), "final_price")


def catalog_price_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final prices of the typed catalog as numbers, with the discount they imply."""
    return price_values(typed_catalog(spark, tables_dir, "sku", "initial_price", "final_price"))
