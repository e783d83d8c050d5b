"""Sales lines: typing, quarantine and revenue reports.

A sales line is ``dd/MM/yyyy city product price`` with single spaces.
The sales line rule: split at every single space (no trimming or quoting;
two spaces give an empty field; empty fields at the end are dropped). A
line is valid when it has at least four fields and the fourth is an
optional sign followed only by decimal digits, with a value in the signed
32-bit range. Later fields are ignored and the date is not checked when
typing; reports put a line whose date is not a real ``dd/MM/yyyy`` date in
the NULL year of its city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.dates import day_first_year
from opsledger.functions.fields import field, split_dropping_trailing_empty
from opsledger.functions.numbers import UNICODE_INTEGER, int32_from_text

SALES_VIEW = "ventes_view"
SALE_COLUMNS = ("line_id", "date", "ville", "produit", "prix")

# Revenue per city and year over the sales view, grouped by the year alias.
REVENUE_BY_CITY_YEAR_SQL = """
SELECT ville,
       year(CASE WHEN date RLIKE '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'
                 THEN try_to_date(date, 'dd/MM/yyyy') END) AS annee,
       sum(prix) AS total_prix
FROM ventes_view
GROUP BY ville, annee
ORDER BY ville, annee
"""

# One city's sales at or above a price, with both values bound as parameters.
SALES_AT_OR_ABOVE_SQL = """
SELECT line_id, date, ville, produit, prix
FROM ventes_view
WHERE ville = :city AND prix >= :min_price
"""


_FIELDS = "_fields"


def _with_price(lines: DataFrame) -> DataFrame:
    """Split every line once at spaces and type its fourth field as ``prix``.

    ``prix`` is NULL exactly on the lines the rule rejects: a valid line's
    fourth field is a non-empty integer, so the plain split agrees with the
    rule's split (which drops trailing empty fields) wherever it matters.
    Both pass through ``explode`` of a one-element array: filters are not
    pushed below it, so the line is split and the price typed only once.
    """
    staged = lines.select("*", F.explode(F.array(F.split(F.col("value"), " ", -1))).alias(_FIELDS))
    price = int32_from_text(F.get(F.col(_FIELDS), 3), any_script_digits=True)
    return staged.select("*", F.explode(F.array(price)).alias("prix"))


def _reject_reason():
    """Why a line with a NULL ``prix`` fails the rule."""
    kept = split_dropping_trailing_empty(F.col("value"), " ")
    return (
        F.when(F.col("value") == "", F.lit("empty line"))
        .when(F.size(kept) < 4, F.lit("fewer than four fields"))
        .when(~field(F.col(_FIELDS), 4).rlike(UNICODE_INTEGER), F.lit("price is not an integer"))
        .otherwise(F.lit("price outside the 32-bit range"))
    )


def parse_sale_lines(lines: DataFrame) -> DataFrame:
    """Apply the sales line rule to every line, keeping all lines.

    Adds ``date, ville, produit, prix`` (NULL on rejected lines) and
    ``reject_reason`` (NULL on valid lines).
    """
    priced = _with_price(lines)
    valid = F.col("prix").isNotNull()
    fields = F.col(_FIELDS)
    return priced.select(
        *lines.columns,
        F.when(valid, field(fields, 1)).alias("date"),
        F.when(valid, field(fields, 2)).alias("ville"),
        F.when(valid, field(fields, 3)).alias("produit"),
        "prix",
        F.when(~valid, _reject_reason()).alias("reject_reason"),
    )


def typed_sales(lines: DataFrame) -> DataFrame:
    """Valid sales lines as ``line_id, date, ville, produit, prix``."""
    fields = F.col(_FIELDS)
    return (
        _with_price(lines)
        .where(F.col("prix").isNotNull())
        .select(
            "line_id",
            field(fields, 1).alias("date"),
            field(fields, 2).alias("ville"),
            field(fields, 3).alias("produit"),
            "prix",
        )
    )


def rejected_sales(lines: DataFrame) -> DataFrame:
    """Rejected lines as ``line_id, file_name, line_no, raw, reason``.

    The reason is worked out only for the rejected lines.
    """
    return (
        _with_price(lines)
        .where(F.col("prix").isNull())
        .select("line_id", "file_name", "line_no", F.col("value").alias("raw"), _reject_reason().alias("reason"))
    )


def rejects_by_reason(lines: DataFrame) -> DataFrame:
    """``file_name, reason, n_lines``: rejected lines counted per source file and reason.

    Counts combine map-side, so a broken file with many rejected lines adds
    one partial row per task.
    """
    return rejected_sales(lines).groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n_lines"))


def line_count(lines: DataFrame) -> DataFrame:
    """Number of raw lines, before any parsing, as ``total_ventes``."""
    return lines.agg(F.count(F.lit(1)).alias("total_ventes"))


def with_sale_year(sales: DataFrame) -> DataFrame:
    """Add ``annee``: the year of a real ``dd/MM/yyyy`` date, else NULL."""
    return sales.withColumn("annee", day_first_year(F.col("date")))


def revenue_by_city(sales: DataFrame) -> DataFrame:
    """``ville, total_prix`` with 64-bit sums, ordered by city."""
    return (
        sales.groupBy("ville")
        .agg(F.sum(F.col("prix").cast("bigint")).alias("total_prix"))
        .orderBy("ville")
    )


def revenue_by_city_year_unordered(sales: DataFrame) -> DataFrame:
    """``ville, annee, total_prix`` without a final sort (for merges and streams)."""
    return (
        with_sale_year(sales)
        .groupBy("ville", "annee")
        .agg(F.sum(F.col("prix").cast("bigint")).alias("total_prix"))
    )


def revenue_by_file_city_year(lines: DataFrame) -> DataFrame:
    """``file_name, ville, annee, total_prix`` over raw lines, in one pass.

    Rejected lines fall into their file's group with a NULL ``ville`` (a
    valid line always has a city, possibly empty), so every file gets at
    least one row even when none of its lines is valid.
    """
    priced = _with_price(lines)
    valid = F.col("prix").isNotNull()
    fields = F.col(_FIELDS)
    return priced.groupBy(
        "file_name",
        F.when(valid, field(fields, 2)).alias("ville"),
        F.when(valid, day_first_year(field(fields, 1))).alias("annee"),
    ).agg(F.sum(F.col("prix").cast("bigint")).alias("total_prix"))


def revenue_by_city_year(sales: DataFrame) -> DataFrame:
    """``ville, annee, total_prix`` ordered by city, then year with NULL first."""
    return revenue_by_city_year_unordered(sales).orderBy(
        F.col("ville").asc_nulls_first(), F.col("annee").asc_nulls_first()
    )


def revenue_by_city_year_sql(sales: DataFrame) -> DataFrame:
    """The city-and-year report as SQL text over the ``ventes_view`` view."""
    sales.createOrReplaceTempView(SALES_VIEW)
    return sales.sparkSession.sql(REVENUE_BY_CITY_YEAR_SQL)


def sales_at_or_above(sales: DataFrame, city: str, min_price: int) -> DataFrame:
    """Sales of ``city`` priced at least ``min_price``, through bound SQL parameters."""
    sales.createOrReplaceTempView(SALES_VIEW)
    return sales.sparkSession.sql(SALES_AT_OR_ABOVE_SQL, args={"city": city, "min_price": min_price})


def file_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, valid and rejected lines, and revenue of the valid ones."""
    valid = F.col("prix").isNotNull()
    return _with_price(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_rejected"),
        F.sum(F.col("prix").cast("bigint")).alias("revenue"),
    )


def product_leaders(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the most revenue per city and year: ``ville, annee, rang, produit, total_prix, part``.

    ``part`` is the product's share of the city's revenue in that year, NULL if that
    is 0. Lines are first summed per product, so windows see one row per product.
    """
    totals = with_sale_year(sales).groupBy("ville", "annee", "produit").agg(F.sum("prix").alias("total_prix"))
    group = Window.partitionBy("ville", "annee")
    ranked = totals.select(
        "ville",
        "annee",
        F.row_number().over(group.orderBy(F.desc("total_prix"), F.asc("produit"))).alias("rang"),
        "produit",
        "total_prix",
        (F.col("total_prix") / F.nullif(F.sum("total_prix").over(group), F.lit(0))).alias("part"),
    )
    return ranked.where(F.col("rang") <= k)
