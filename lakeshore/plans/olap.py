"""OLAP over the rental sales: slice, dice, roll-up, drill-down, grouping sets and cubes.

Two sales bases feed these queries:

* cells by (day of month, film rating, renter geography) - payments linked to a film
  through rentals and inventory and to a renter by ``customer_id``;
* revenue by (month, store country) - payments linked to a store.

A cube or a set of groupings is computed in one pass (Spark's ``Expand`` feeding one
hash aggregate with partial aggregation before the shuffle), instead of one scan per
grouping. ``grouping_id`` is exposed so that a NULL country in the data is never
mistaken for a subtotal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.ranking import top_k
from lakeshore.plans.rentals import payment_links
from lakeshore.sources.tables import load_tables


# ---------------------------------------------------------------------------
# Day x rating x geography cells
# ---------------------------------------------------------------------------

def sales_cells(payments, rentals, inventory, films, renters, geography: str = "city") -> DataFrame:
    """Linked payments with ``day``, ``rating`` and the renter's ``geography`` column."""
    base = (payment_links(payments, rentals, inventory)
            .join(films.select("film_id", "rating"), "film_id")
            .join(renters.select("customer_id", geography), "customer_id"))
    return base.select(F.dayofmonth("payment_date").alias("day"), "rating", geography, "amount")


def top_cells(cells: DataFrame, geography: str, k: int = 20, tie_order: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` (day, rating, geography) cells with the largest revenue."""
    revenue = cells.groupBy("day", "rating", geography).agg(F.sum("amount").alias("revenue"))
    ties = tie_order or ("day", "rating", geography)
    return top_k(revenue, k, F.desc("revenue"), *[F.asc_nulls_first(c) for c in ties])


def olap_base(payments, rentals, inventory, films, renters, k: int = 20) -> DataFrame:
    """Top cells by day of month, film rating and renter city."""
    return top_cells(sales_cells(payments, rentals, inventory, films, renters, "city"), "city", k)


def olap_slice(payments, rentals, inventory, films, renters, rating: str = "PG-13", k: int = 20) -> DataFrame:
    """Top cells with one dimension fixed: the film rating."""
    cells = sales_cells(payments, rentals, inventory, films.where(F.col("rating") == rating), renters, "city")
    return top_cells(cells, "city", k, tie_order=("day", "city"))


def olap_dice(payments, rentals, inventory, films, renters,
              ratings: Sequence[str] = ("PG-13", "PG"), days: Sequence[int] = (1, 15, 30),
              cities: Sequence[str] | None = None, top_cities: int = 2, k: int = 20) -> DataFrame:
    """Top cells of a sub-cube: value sets on rating, renter city and day of month.

    Without ``cities``, the ``top_cities`` renter cities with the most linked revenue
    are used; they come from a small top-k aggregate that is broadcast into the filter.
    """
    cells = sales_cells(payments, rentals, inventory, films, renters, "city")
    diced = cells.where(F.col("rating").isin(list(ratings)) & F.col("day").isin(list(days)))
    if cities is not None:
        diced = diced.where(F.col("city").isin(list(cities)))
    else:
        per_city = cells.groupBy("city").agg(F.sum("amount").alias("_rev"))
        chosen = top_k(per_city, top_cities, F.desc("_rev"), F.asc_nulls_first("city")).select("city")
        diced = diced.join(F.broadcast(chosen), "city", "left_semi")
    return top_cells(diced, "city", k)


def olap_roll_up(payments, rentals, inventory, films, renters, k: int = 20) -> DataFrame:
    """City rolled up to country."""
    return top_cells(sales_cells(payments, rentals, inventory, films, renters, "country"), "country", k)


def olap_drill_down(payments, rentals, inventory, films, renters, k: int = 20) -> DataFrame:
    """City drilled down to district."""
    return top_cells(sales_cells(payments, rentals, inventory, films, renters, "district"), "district", k)


_CELLS_SQL = """
WITH cells AS (
  SELECT CAST(dayofmonth(p.payment_date) AS INTEGER) AS day, f.rating, c.{geo}, p.amount
  FROM payments p JOIN rentals r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON i.film_id = f.film_id
  JOIN renters c ON p.customer_id = c.customer_id
)
"""

OLAP_BASE_SQL = _CELLS_SQL.format(geo="city") + """
SELECT day, rating, city, SUM(amount) AS revenue FROM cells GROUP BY 1, 2, 3
ORDER BY revenue DESC, day, rating NULLS FIRST, city NULLS FIRST LIMIT 20
"""

OLAP_SLICE_SQL = _CELLS_SQL.format(geo="city") + """
SELECT day, rating, city, SUM(amount) AS revenue FROM cells WHERE rating = 'PG-13' GROUP BY 1, 2, 3
ORDER BY revenue DESC, day, city NULLS FIRST LIMIT 20
"""

OLAP_DICE_SQL = _CELLS_SQL.format(geo="city") + """
, top_city AS (SELECT city FROM cells GROUP BY city ORDER BY SUM(amount) DESC, city NULLS FIRST LIMIT 2)
SELECT day, rating, city, SUM(amount) AS revenue FROM cells
WHERE rating IN ('PG-13', 'PG') AND day IN (1, 15, 30) AND city IN (SELECT city FROM top_city)
GROUP BY 1, 2, 3 ORDER BY revenue DESC, day, rating NULLS FIRST, city NULLS FIRST LIMIT 20
"""

OLAP_ROLL_UP_SQL = _CELLS_SQL.format(geo="country") + """
SELECT day, rating, country, SUM(amount) AS revenue FROM cells GROUP BY 1, 2, 3
ORDER BY revenue DESC, day, rating NULLS FIRST, country NULLS FIRST LIMIT 20
"""

OLAP_DRILL_DOWN_SQL = _CELLS_SQL.format(geo="district") + """
SELECT day, rating, district, SUM(amount) AS revenue FROM cells GROUP BY 1, 2, 3
ORDER BY revenue DESC, day, rating NULLS FIRST, district NULLS FIRST LIMIT 20
"""


# ---------------------------------------------------------------------------
# Month x store country: grouping sets, cube, cube by union
# ---------------------------------------------------------------------------

def store_sales(payments, rentals, inventory, stores) -> DataFrame:
    """Linked payments with ``month`` number and the store's ``country``."""
    base = payment_links(payments, rentals, inventory).join(stores.select("store_id", "country"), "store_id")
    return base.select(F.month("payment_date").alias("month"), "country", "amount")


def _with_gid(agg: DataFrame) -> DataFrame:
    return agg.select("month", "country", F.col("gid").cast("int").alias("grouping_id"), "revenue")


def _total(sales: DataFrame) -> DataFrame:
    return sales.agg(F.sum("amount").alias("revenue")).select(
        F.lit(None).cast("int").alias("month"), F.lit(None).cast("string").alias("country"),
        F.lit(3).alias("gid"), "revenue")


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Revenue over every subset of (month, country). The total has its row even when no
    payment is linked."""
    agg = sales.cube("month", "country").agg(F.grouping_id().alias("gid"), F.sum("amount").alias("revenue"))
    return _with_gid(agg.where("gid <> 3")).unionByName(_with_gid(_total(sales)))


def revenue_grouping_sets(sales: DataFrame) -> DataFrame:
    """Revenue per (month, country), per month, per country, and the total.

    The three keyed groupings share one ``Expand`` + aggregate; the total comes from
    a global aggregate, which yields its row even when no payment is linked.
    """
    keyed = sales.groupingSets([["month", "country"], ["month"], ["country"]], "month", "country").agg(
        F.grouping_id().alias("gid"), F.sum("amount").alias("revenue"))
    return _with_gid(keyed).unionByName(_with_gid(_total(sales)))


def revenue_cube_by_union(sales: DataFrame) -> DataFrame:
    """The same cube stacked from four separate aggregates, month written as text."""
    month_text = F.col("month").cast("string")
    null_text = F.lit(None).cast("string")
    total = sales.agg(F.sum("amount").alias("revenue")).select(null_text.alias("month"), null_text.alias("country"), "revenue")
    by_month = sales.groupBy("month").agg(F.sum("amount").alias("revenue")).select(
        month_text.alias("month"), null_text.alias("country"), "revenue")
    by_country = sales.groupBy("country").agg(F.sum("amount").alias("revenue")).select(
        null_text.alias("month"), "country", "revenue")
    by_both = sales.groupBy("month", "country").agg(F.sum("amount").alias("revenue")).select(
        month_text.alias("month"), "country", "revenue")
    return total.unionByName(by_month).unionByName(by_country).unionByName(by_both)


_STORE_SALES_SQL = """
WITH sales AS (
  SELECT CAST(month(p.payment_date) AS INTEGER) AS month, s.country, p.amount
  FROM payments p JOIN rentals r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id JOIN stores s ON i.store_id = s.store_id
)
"""

CUBE_SQL = _STORE_SALES_SQL + """
SELECT month, country, CAST(grouping(month, country) AS INTEGER) AS grouping_id, SUM(amount) AS revenue
FROM sales GROUP BY CUBE (month, country)
"""

GROUPING_SETS_SQL = _STORE_SALES_SQL + """
SELECT month, country, CAST(grouping(month, country) AS INTEGER) AS grouping_id, SUM(amount) AS revenue
FROM sales GROUP BY GROUPING SETS ((), (month), (country), (month, country))
"""

CUBE_BY_UNION_SQL = _STORE_SALES_SQL + """
SELECT NULL::VARCHAR AS month, NULL::VARCHAR AS country, SUM(amount) AS revenue FROM sales
UNION ALL SELECT CAST(month AS VARCHAR), NULL, SUM(amount) FROM sales GROUP BY month
UNION ALL SELECT NULL, country, SUM(amount) FROM sales GROUP BY country
UNION ALL SELECT CAST(month AS VARCHAR), country, SUM(amount) FROM sales GROUP BY month, country
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

_CELL_TABLES = ("payments", "rentals", "inventory", "films", "renters")
_STORE_TABLES = ("payments", "rentals", "inventory", "stores")


def _t(spark, data_dir, names):
    tables = load_tables(spark, data_dir, *names)
    return [tables[n] for n in names]


def olap_base_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``olap_base`` over the tables under ``data_dir``."""
    return olap_base(*_t(spark, data_dir, _CELL_TABLES))


def olap_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``olap_slice`` over the tables under ``data_dir``."""
    return olap_slice(*_t(spark, data_dir, _CELL_TABLES))


def olap_dice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``olap_dice`` over the tables under ``data_dir``."""
    return olap_dice(*_t(spark, data_dir, _CELL_TABLES))


def olap_roll_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``olap_roll_up`` over the tables under ``data_dir``."""
    return olap_roll_up(*_t(spark, data_dir, _CELL_TABLES))


def olap_drill_down_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``olap_drill_down`` over the tables under ``data_dir``."""
    return olap_drill_down(*_t(spark, data_dir, _CELL_TABLES))


def cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue over every subset of month and store country, with grouping ids."""
    return revenue_cube(store_sales(*_t(spark, data_dir, _STORE_TABLES)))


def grouping_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by month, by store country, by both and in total."""
    return revenue_grouping_sets(store_sales(*_t(spark, data_dir, _STORE_TABLES)))


def cube_by_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month by store-country cube stacked from four aggregates, month as text."""
    return revenue_cube_by_union(store_sales(*_t(spark, data_dir, _STORE_TABLES)))
