"""Movie-rental warehouse: revenue reports, catalogue views, stock and balances.

Inputs are the normalised rental tables: ``payments``, ``rentals`` and ``renters``
grow with the business; ``films``, ``inventory`` and ``stores`` are small catalogues.
Payments reach a film or store through ``rentals`` (``rental_id``) and ``inventory``
(``inventory_id``). The payments-rentals join is the one large equi-join; it shuffles
on ``rental_id``. The catalogue joins are left to Spark, which broadcasts them when
their measured size is under the broadcast threshold and otherwise falls back to a
sort-merge join. Money is summed as decimal, so ``sum(decimal(5,2))`` is
``decimal(15,2)`` and results are exact.

Each ``*_job(spark, data_dir)`` reads the tables it needs and calls the DataFrame
function of the same name. The ``*_SQL`` constants state the same results in plain
SQL over tables registered under their names; the test suite runs them in DuckDB.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.ranking import top_k
from lakeshore.sources.tables import load_tables, read_table

# Words left out of film search tokens.
SEARCH_STOP_WORDS = ("a", "an", "and", "at", "by", "for", "in", "is", "of", "on", "the", "to",
                     "who", "must", "with")


# ---------------------------------------------------------------------------
# Shared links
# ---------------------------------------------------------------------------

def payment_links(payments: DataFrame, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments that reach a copy: payment columns plus ``film_id`` and ``store_id``.

    Inner joins drop unlinked payments (NULL ``rental_id`` never matches).
    """
    r = rentals.select("rental_id", "inventory_id")
    i = inventory.select("inventory_id", "film_id", "store_id")
    return payments.join(r, "rental_id").join(i, "inventory_id")


def payment_films(payments, rentals, inventory, films) -> DataFrame:
    return payment_links(payments, rentals, inventory).join(films, "film_id")


# ---------------------------------------------------------------------------
# Revenue reports
# ---------------------------------------------------------------------------

def top_titles(payments, rentals, inventory, films, k: int = 10) -> DataFrame:
    """The ``k`` film titles with the most revenue (films sharing a title merge)."""
    base = payment_links(payments, rentals, inventory).join(films.select("film_id", "title"), "film_id")
    revenue = base.groupBy("title").agg(F.sum("amount").alias("revenue"))
    return top_k(revenue, k, F.desc("revenue"), F.asc("title"))


TOP_TITLES_SQL = """
SELECT f.title, SUM(p.amount) AS revenue
FROM payments p JOIN rentals r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON i.film_id = f.film_id
GROUP BY f.title ORDER BY revenue DESC, f.title LIMIT 10
"""


def top_cities(payments, renters, k: int = 10) -> DataFrame:
    """The ``k`` customer cities that paid the most (same-named cities merge)."""
    base = payments.join(renters.select("customer_id", "city"), "customer_id")
    revenue = base.groupBy("city").agg(F.sum("amount").alias("revenue"))
    return top_k(revenue, k, F.desc("revenue"), F.asc_nulls_first("city"))


TOP_CITIES_SQL = """
SELECT c.city, SUM(p.amount) AS revenue
FROM payments p JOIN renters c ON p.customer_id = c.customer_id
GROUP BY c.city ORDER BY revenue DESC, c.city NULLS FIRST LIMIT 10
"""


def revenue_by_month(payments) -> DataFrame:
    """Revenue per month number, years merged."""
    return (payments.groupBy(F.month("payment_date").alias("month"))
                    .agg(F.sum("amount").alias("revenue")))


REVENUE_BY_MONTH_SQL = """
SELECT CAST(month(payment_date) AS INTEGER) AS month, SUM(amount) AS revenue
FROM payments GROUP BY 1
"""


def revenue_title_city_month(payments, rentals, inventory, films, renters) -> DataFrame:
    """Revenue by title, customer city and month number, from the normalised tables."""
    base = (payment_links(payments, rentals, inventory)
            .join(films.select("film_id", "title"), "film_id")
            .join(renters.select("customer_id", "city"), "customer_id"))
    return (base.groupBy("title", "city", F.month("payment_date").alias("month"))
                .agg(F.sum("amount").alias("revenue")))


REVENUE_TITLE_CITY_MONTH_SQL = """
SELECT f.title, c.city, CAST(month(p.payment_date) AS INTEGER) AS month, SUM(p.amount) AS revenue
FROM payments p JOIN rentals r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON i.film_id = f.film_id
JOIN renters c ON p.customer_id = c.customer_id
GROUP BY 1, 2, 3
"""


def sales_by_category(payments, rentals, inventory, films) -> DataFrame:
    """Revenue per film category; uncategorised films are left out."""
    cats = films.select("film_id", "category").where(F.col("category").isNotNull())
    base = payment_links(payments, rentals, inventory).join(cats, "film_id")
    return base.groupBy("category").agg(F.sum("amount").alias("total_sales"))


SALES_BY_CATEGORY_SQL = """
SELECT f.category, SUM(p.amount) AS total_sales
FROM payments p JOIN rentals r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON i.film_id = f.film_id
WHERE f.category IS NOT NULL GROUP BY f.category
"""


def sales_by_store(payments, rentals, inventory, stores) -> DataFrame:
    """Revenue per store, labelled ``city,country`` and by manager name.

    Revenue is aggregated per ``store_id`` first; the store labels join the
    aggregate, which has one row per store.
    """
    per_store = (payment_links(payments, rentals, inventory)
                 .groupBy("store_id").agg(F.sum("amount").alias("total_sales")))
    labels = stores.select(
        "store_id",
        F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
        F.concat(F.col("manager_first_name"), F.lit(" "), F.col("manager_last_name")).alias("manager"))
    return per_store.join(labels, "store_id").select("store_id", "store", "manager", "total_sales")


SALES_BY_STORE_SQL = """
SELECT s.store_id, s.city || ',' || s.country AS store,
       s.manager_first_name || ' ' || s.manager_last_name AS manager, SUM(p.amount) AS total_sales
FROM payments p JOIN rentals r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN stores s ON i.store_id = s.store_id
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------
# Catalogue and contact views
# ---------------------------------------------------------------------------

def contact_list(renters) -> DataFrame:
    """Customer contact list: full name, address and an ``active`` note."""
    return renters.select(
        F.col("customer_id").alias("id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone", "city", "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"))


def staff_list(stores) -> DataFrame:
    """Store managers with full name, address and the store they run."""
    return stores.select(
        F.col("manager_staff_id").alias("id"),
        F.concat(F.col("manager_first_name"), F.lit(" "), F.col("manager_last_name")).alias("name"),
        "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
        F.col("store_id").alias("sid"))


CONTACT_LIST_SQL = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code,
       phone, city, country, CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM renters
"""


def _capitalised(col):
    """First letter upper case, the rest lower case (the whole text, not each word)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def film_list(films, nicer: bool = False) -> DataFrame:
    """One line per film with its cast as text, actors in ascending ``actor_id``.

    Films without a category or without any actor drop out. With ``nicer`` each
    name is capitalised and first and last names are joined without a space, as the
    catalogue's display list writes them. Everything happens inside the film's row
    (array functions), so there is no shuffle.
    """
    cast_sorted = F.array_sort(F.col("actors"))
    if nicer:
        names = F.transform(cast_sorted, lambda a: F.concat(_capitalised(a["first_name"]),
                                                            _capitalised(a["last_name"])))
    else:
        names = F.transform(cast_sorted, lambda a: F.concat(a["first_name"], F.lit(" "), a["last_name"]))
    return (films.where(F.col("category").isNotNull() & (F.size("actors") > 0))
                 .select(F.col("film_id").alias("fid"), "title", "description", "category",
                         F.col("rental_rate").alias("price"), "length", "rating",
                         F.array_join(names, ", ").alias("actors")))


FILM_LIST_SQL = """
SELECT f.film_id AS fid, f.title, f.description, f.category, f.rental_rate AS price, f.length, f.rating,
       string_agg(a.first_name || ' ' || a.last_name, ', ' ORDER BY a.actor_id, a.first_name, a.last_name) AS actors
FROM films f, (SELECT film_id, unnest(actors) AS a FROM films) x
WHERE f.film_id = x.film_id AND f.category IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""


def actor_info(films) -> DataFrame:
    """Per actor: ``category: title, title`` entries for each category, joined by ``; ``.

    Two aggregations: titles per (actor, category), then entries per actor. Both are
    bounded by the size of the film catalogue, not by the fact tables.
    """
    cast = films.select("title", "category", F.explode("actors").alias("a")).select(
        F.col("a.actor_id").alias("actor_id"), F.col("a.first_name").alias("first_name"),
        F.col("a.last_name").alias("last_name"), "category", "title")
    per_category = (cast.groupBy("actor_id", "category")
                    .agg(F.min(F.struct("first_name", "last_name")).alias("name"),
                         F.array_join(F.array_sort(F.collect_set("title")), ", ").alias("titles")))
    entries = F.array_sort(F.filter(F.collect_list(F.struct("category", "titles")),
                                    lambda e: e["category"].isNotNull()))
    texts = F.transform(entries, lambda e: F.concat(e["category"], F.lit(": "), e["titles"]))
    per_actor = per_category.groupBy("actor_id").agg(F.min("name").alias("name"), texts.alias("texts"))
    return per_actor.select(
        "actor_id", F.col("name.first_name").alias("first_name"), F.col("name.last_name").alias("last_name"),
        F.when(F.size("texts") > 0, F.array_join("texts", "; ")).alias("film_info"))


ACTOR_INFO_SQL = """
WITH cast_rows AS (
  SELECT a.actor_id AS actor_id, a.first_name AS first_name, a.last_name AS last_name, category, title
  FROM (SELECT title, category, unnest(actors) AS a FROM films)
), per_cat AS (
  SELECT actor_id, category, string_agg(DISTINCT title, ', ' ORDER BY title) AS titles
  FROM cast_rows WHERE category IS NOT NULL GROUP BY 1, 2
), info AS (
  SELECT actor_id, string_agg(category || ': ' || titles, '; ' ORDER BY category) AS film_info
  FROM per_cat GROUP BY 1
), names AS (
  SELECT actor_id, min(first_name) AS first_name FROM cast_rows GROUP BY 1
)
SELECT n.actor_id, n.first_name, (SELECT min(last_name) FROM cast_rows c
       WHERE c.actor_id = n.actor_id AND c.first_name = n.first_name) AS last_name, i.film_info
FROM names n LEFT JOIN info i ON n.actor_id = i.actor_id
"""


def film_features_1nf(films) -> DataFrame:
    """One row per special feature of a film, with its 1-based position."""
    return films.select("film_id", F.posexplode("special_features").alias("pos", "feature")).select(
        "film_id", (F.col("pos") + 1).cast("int").alias("position"), "feature")


FILM_FEATURES_1NF_SQL = """
SELECT film_id, CAST(generate_subscripts(special_features, 1) AS INTEGER) AS position,
       unnest(special_features) AS feature
FROM films
"""


def search_tokens(*texts) -> "F.Column":
    """Sorted distinct lower-case tokens (runs of Unicode letters or digits) of the
    given text columns, without stop words. No stemming."""
    joined = F.concat_ws(" ", *texts)
    raw = F.regexp_extract_all(joined, F.lit(r"([\p{L}\p{N}]+)"), 1)
    lowered = F.transform(raw, lambda t: F.lower(t))
    stops = F.array(*[F.lit(w) for w in SEARCH_STOP_WORDS])
    return F.array_sort(F.array_distinct(F.array_except(lowered, stops)))


def film_search_tokens(films) -> DataFrame:
    """A searchable term list per film from its title and description."""
    return films.select("film_id", search_tokens(F.col("title"), F.col("description")).alias("tokens"))


FILM_SEARCH_TOKENS_SQL = """
SELECT film_id, list_sort(list_distinct(list_filter(
         list_transform(regexp_extract_all(concat_ws(' ', title, description), '[\\p{L}\\p{N}]+'), lambda t: lower(t)),
         lambda t: t NOT IN ('a', 'an', 'and', 'at', 'by', 'for', 'in', 'is', 'of', 'on', 'the', 'to', 'who', 'must',
                        'with')))) AS tokens
FROM films
"""


# ---------------------------------------------------------------------------
# Stock, holders, balances and rewards
# ---------------------------------------------------------------------------

def open_rentals(rentals) -> DataFrame:
    """Per copy: unreturned rentals and the distinct customers holding it."""
    return (rentals.where(F.col("return_date").isNull())
                   .groupBy("inventory_id")
                   .agg(F.count(F.lit(1)).alias("open_rentals"),
                        F.min("customer_id").alias("customer_id"),
                        F.count_distinct("customer_id").alias("holders")))


def inventory_in_stock(inventory, rentals) -> DataFrame:
    """Every copy with ``in_stock`` false when it has an unreturned rental."""
    opened = open_rentals(rentals).select("inventory_id", "open_rentals")
    joined = inventory.select("inventory_id", "film_id", "store_id").join(opened, "inventory_id", "left")
    n = F.coalesce(F.col("open_rentals"), F.lit(0)).cast("long")
    return joined.select("inventory_id", "film_id", "store_id", (n == 0).alias("in_stock"), n.alias("open_rentals"))


INVENTORY_IN_STOCK_SQL = """
SELECT i.inventory_id, i.film_id, i.store_id, coalesce(o.n, 0) = 0 AS in_stock, coalesce(o.n, 0) AS open_rentals
FROM inventory i LEFT JOIN (SELECT inventory_id, count(*) AS n FROM rentals
                            WHERE return_date IS NULL GROUP BY 1) o ON i.inventory_id = o.inventory_id
"""


def film_stock(inventory, rentals) -> DataFrame:
    """Per film and store: copies, available copies and copies rented out."""
    stock = inventory_in_stock(inventory, rentals)
    return (stock.groupBy("film_id", "store_id")
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.count_if(F.col("in_stock")).alias("available"),
                      F.count_if(~F.col("in_stock")).alias("rented_out")))


FILM_STOCK_SQL = """
SELECT i.film_id, i.store_id, count(*) AS copies,
       count(*) FILTER (WHERE o.inventory_id IS NULL) AS available,
       count(*) FILTER (WHERE o.inventory_id IS NOT NULL) AS rented_out
FROM inventory i LEFT JOIN (SELECT DISTINCT inventory_id FROM rentals WHERE return_date IS NULL) o
  ON i.inventory_id = o.inventory_id
GROUP BY 1, 2
"""


def copies_of_film(inventory, rentals, film_id: int, store_id: int, in_stock: bool = True) -> DataFrame:
    """Ids of one film's copies at one store that are on the shelf (or, with
    ``in_stock=False``, rented out): a parameterised query over all copies."""
    stock = inventory_in_stock(inventory, rentals)
    picked = stock.where((F.col("film_id") == film_id) & (F.col("store_id") == store_id)
                         & (F.col("in_stock") == F.lit(in_stock)))
    return picked.select("inventory_id")


def inventory_holder(inventory, rentals) -> DataFrame:
    """Every copy with a customer holding it (an unreturned rental), if any."""
    opened = open_rentals(rentals).select("inventory_id", "customer_id", "holders")
    return (inventory.select("inventory_id").join(opened, "inventory_id", "left")
                     .select("inventory_id", "customer_id",
                             F.coalesce(F.col("holders"), F.lit(0)).cast("long").alias("holders")))


INVENTORY_HOLDER_SQL = """
SELECT i.inventory_id, o.customer_id, coalesce(o.holders, 0) AS holders
FROM inventory i LEFT JOIN (SELECT inventory_id, min(customer_id) AS customer_id,
                                   count(DISTINCT customer_id) AS holders
                            FROM rentals WHERE return_date IS NULL GROUP BY 1) o
  ON i.inventory_id = o.inventory_id
"""

MICROS_PER_DAY = 86_400_000_000


def customer_balance(renters, rentals, inventory, films, payments,
                     as_of: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """Each customer's balance at ``as_of``: fees plus one per overdue day minus payments.

    Late days are whole days (rounded down) by which a returned rental outlasted the
    film's rental duration; unreturned rentals add no late fee and there is no
    replacement-cost charge. Rentals and payments are aggregated per customer
    before they meet the customer table.
    """
    cutoff = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")  # wall-clock time, no zone
    held = F.unix_micros(F.col("return_date").cast("timestamp")) - F.unix_micros(F.col("rental_date").cast("timestamp"))
    excess = held - F.col("rental_duration").cast("long") * F.lit(MICROS_PER_DAY)
    late_days = F.when(F.col("return_date").isNotNull() & (excess > 0),
                       F.floor(excess / F.lit(MICROS_PER_DAY))).otherwise(F.lit(0)).cast("long")
    film_terms = films.select("film_id", "rental_rate", "rental_duration")
    fees = (rentals.where(F.col("rental_date") <= cutoff)
                   .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                   .join(film_terms, "film_id")
                   .groupBy("customer_id")
                   .agg(F.sum("rental_rate").alias("fees"), F.sum(late_days).alias("late")))
    paid = (payments.where(F.col("payment_date") <= cutoff)
                    .groupBy("customer_id").agg(F.sum("amount").alias("paid")))
    zero = F.lit(Decimal("0.00"))
    out = (renters.select("customer_id").join(fees, "customer_id", "left").join(paid, "customer_id", "left")
           .select("customer_id",
                   F.coalesce(F.col("fees"), zero).cast("decimal(15,2)").alias("fees"),
                   F.coalesce(F.col("late"), F.lit(0)).cast("long").alias("late"),
                   F.coalesce(F.col("paid"), zero).cast("decimal(15,2)").alias("paid")))
    return out.withColumn("balance", (F.col("fees") + F.col("late") - F.col("paid")).cast("decimal(15,2)"))


CUSTOMER_BALANCE_SQL = """
WITH r AS (
  SELECT r.customer_id, f.rental_rate,
         CASE WHEN r.return_date IS NOT NULL
                   AND epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000 > 0
              THEN floor((epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000)
                         / 86400000000) ELSE 0 END AS late
  FROM rentals r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON i.film_id = f.film_id
  WHERE r.rental_date <= TIMESTAMP '2023-07-01 00:00:00'
), fees AS (SELECT customer_id, sum(rental_rate) AS fees, sum(late) AS late FROM r GROUP BY 1),
paid AS (SELECT customer_id, sum(amount) AS paid FROM payments
         WHERE payment_date <= TIMESTAMP '2023-07-01 00:00:00' GROUP BY 1)
SELECT c.customer_id, CAST(coalesce(f.fees, 0) AS DECIMAL(15,2)) AS fees, CAST(coalesce(f.late, 0) AS BIGINT) AS late,
       CAST(coalesce(p.paid, 0) AS DECIMAL(15,2)) AS paid,
       CAST(coalesce(f.fees, 0) + coalesce(f.late, 0) - coalesce(p.paid, 0) AS DECIMAL(15,2)) AS balance
FROM renters c LEFT JOIN fees f ON c.customer_id = f.customer_id LEFT JOIN paid p ON c.customer_id = p.customer_id
"""


def rewards_report(payments, renters, as_of: dt.date = dt.date(2023, 6, 15),
                   min_purchases: int = 3, min_amount: Decimal = Decimal("10.00")) -> DataFrame:
    """Renters whose purchases in the calendar month three months before ``as_of``
    exceed both thresholds, strictly. A zero threshold is refused."""
    if not min_purchases or not min_amount:
        raise ValueError("rewards_report needs non-zero min_purchases and min_amount")
    first = dt.date(as_of.year, as_of.month, 1)
    month_index = first.year * 12 + first.month - 1 - 3
    start = dt.date(month_index // 12, month_index % 12 + 1, 1)
    end_index = month_index + 1
    end = dt.date(end_index // 12, end_index % 12 + 1, 1)
    day = F.to_date("payment_date")
    qualifying = (payments.where((day >= F.lit(start)) & (day < F.lit(end)))
                          .groupBy("customer_id")
                          .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
                          .where((F.col("n") > min_purchases) & (F.col("total") > F.lit(Decimal(min_amount)))))
    return renters.join(qualifying.select("customer_id"), "customer_id", "left_semi")


REWARDS_REPORT_SQL = """
SELECT c.* FROM renters c WHERE c.customer_id IN (
  SELECT customer_id FROM payments
  WHERE CAST(payment_date AS DATE) >= DATE '2023-03-01' AND CAST(payment_date AS DATE) < DATE '2023-04-01'
  GROUP BY 1 HAVING count(*) > 3 AND sum(amount) > 10.00)
"""


def big_spenders(payments, rentals, inventory, films, renters, threshold: Decimal = Decimal("30.00")) -> DataFrame:
    """Payments over ``threshold`` with the customer's name, the film and the active flag."""
    big = payments.where(F.col("amount") > F.lit(threshold))
    base = (payment_links(big, rentals, inventory)
            .join(films.select("film_id", "title"), "film_id")
            .join(renters.select("customer_id", "first_name", "last_name", "activebool"), "customer_id"))
    return base.select("payment_id",
                       F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
                       "title", "amount", F.col("activebool").alias("active"))


BIG_SPENDERS_SQL = """
SELECT p.payment_id, c.first_name || ' ' || c.last_name AS customer_name, f.title, p.amount, c.activebool AS active
FROM payments p JOIN rentals r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON i.film_id = f.film_id
JOIN renters c ON p.customer_id = c.customer_id
WHERE p.amount > 30.00
"""


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def _t(spark, data_dir, *names):
    tables = load_tables(spark, data_dir, *names)
    return [tables[n] for n in names]


def top_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``top_titles`` over the tables under ``data_dir``."""
    return top_titles(*_t(spark, data_dir, "payments", "rentals", "inventory", "films"))


def top_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``top_cities`` over the tables under ``data_dir``."""
    return top_cities(*_t(spark, data_dir, "payments", "renters"))


def revenue_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``revenue_by_month`` over the tables under ``data_dir``."""
    return revenue_by_month(read_table(spark, data_dir, "payments"))


def revenue_title_city_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``revenue_title_city_month`` over the tables under ``data_dir``."""
    return revenue_title_city_month(*_t(spark, data_dir, "payments", "rentals", "inventory", "films", "renters"))


def sales_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sales_by_category`` over the tables under ``data_dir``."""
    return sales_by_category(*_t(spark, data_dir, "payments", "rentals", "inventory", "films"))


def sales_by_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sales_by_store`` over the tables under ``data_dir``."""
    return sales_by_store(*_t(spark, data_dir, "payments", "rentals", "inventory", "stores"))


def contact_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``contact_list`` over the tables under ``data_dir``."""
    return contact_list(read_table(spark, data_dir, "renters"))


def film_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``film_list`` over the tables under ``data_dir``."""
    return film_list(read_table(spark, data_dir, "films"))


def actor_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``actor_info`` over the tables under ``data_dir``."""
    return actor_info(read_table(spark, data_dir, "films"))


def film_features_1nf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``film_features_1nf`` over the tables under ``data_dir``."""
    return film_features_1nf(read_table(spark, data_dir, "films"))


def film_search_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``film_search_tokens`` over the tables under ``data_dir``."""
    return film_search_tokens(read_table(spark, data_dir, "films"))


def inventory_in_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``inventory_in_stock`` over the tables under ``data_dir``."""
    return inventory_in_stock(*_t(spark, data_dir, "inventory", "rentals"))


def film_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``film_stock`` over the tables under ``data_dir``."""
    return film_stock(*_t(spark, data_dir, "inventory", "rentals"))


def inventory_holder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``inventory_holder`` over the tables under ``data_dir``."""
    return inventory_holder(*_t(spark, data_dir, "inventory", "rentals"))


def customer_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``customer_balance`` over the tables under ``data_dir``."""
    return customer_balance(*_t(spark, data_dir, "renters", "rentals", "inventory", "films", "payments"))


def rewards_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``rewards_report`` over the tables under ``data_dir``."""
    return rewards_report(*_t(spark, data_dir, "payments", "renters"))


def big_spenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``big_spenders`` over the tables under ``data_dir``."""
    return big_spenders(*_t(spark, data_dir, "payments", "rentals", "inventory", "films", "renters"))


# ---------------------------------------------------------------------------
# Star schema load
# ---------------------------------------------------------------------------

def rental_star(payments, rentals, inventory, films, renters, stores,
                load_date: dt.date = dt.date(2023, 7, 1), with_keys: bool = True) -> dict[str, DataFrame]:
    """Date, customer, movie and store dimensions and a sales fact per linked payment.

    Customer and store validity dates are the ``load_date`` parameter, so a rerun
    gives the same tables. The fact's ``sales_key`` values are unique per row.
    """
    from lakeshore.functions.time import date_key, is_weekend
    from lakeshore.operators.keys import with_unique_ids

    day = F.to_date("payment_date")
    dim_date = (payments.select(day.alias("date")).distinct()
                .select(date_key("date").alias("date_key"), "date",
                        F.year("date").cast("smallint").alias("year"),
                        F.quarter("date").cast("smallint").alias("quarter"),
                        F.month("date").cast("smallint").alias("month"),
                        F.dayofmonth("date").cast("smallint").alias("day"),
                        F.weekofyear("date").cast("smallint").alias("week"),
                        is_weekend("date").alias("is_weekend")))
    loaded = F.lit(load_date)
    dim_customer = renters.select(
        F.col("customer_id").alias("customer_key"), "customer_id", "first_name", "last_name", "email", "address",
        "address2", "district", "city", "country", "postal_code", "phone", "active", "create_date",
        loaded.alias("start_date"), loaded.alias("end_date"))
    dim_movie = films.select(
        F.col("film_id").alias("movie_key"), "film_id", "title", "description", "release_year", "language",
        "original_language", "rental_duration", "length", "rating",
        F.array_join("special_features", ",").alias("special_features"))
    dim_store = stores.select(
        F.col("store_id").alias("store_key"), "store_id", "address", "district", "city", "country", "postal_code",
        "manager_first_name", "manager_last_name", loaded.alias("start_date"), loaded.alias("end_date"))
    linked = payment_links(payments, rentals, inventory)
    fact = linked.select(date_key("payment_date").alias("date_key"), F.col("customer_id").alias("customer_key"),
                         F.col("film_id").alias("movie_key"), F.col("store_id").alias("store_key"),
                         F.col("amount").alias("sales_amount"))
    if with_keys:
        fact = with_unique_ids(fact, "sales_key").select("sales_key", "date_key", "customer_key", "movie_key",
                                                         "store_key", "sales_amount")
    return {"dim_date": dim_date, "dim_customer": dim_customer, "dim_movie": dim_movie, "dim_store": dim_store,
            "fact_sales": fact}


def rental_star_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five star tables (replacing earlier versions) and return the fact."""
    from lakeshore.session import stable_output_dir
    from lakeshore.sources.files import register_table, write_parquet

    tables = rental_star(*_t(spark, data_dir, "payments", "rentals", "inventory", "films", "renters", "stores"))
    root = stable_output_dir(spark, "rental_star", data_dir)
    for name, df in tables.items():
        write_parquet(df, f"{root}/{name}")
        register_table(spark, name, f"{root}/{name}")
    return spark.table("fact_sales")


RENTAL_STAR_FACT_SQL = """
SELECT CAST(strftime(p.payment_date, '%Y%m%d') AS INTEGER) AS date_key, p.customer_id AS customer_key,
       i.film_id AS movie_key, i.store_id AS store_key, p.amount AS sales_amount
FROM payments p JOIN rentals r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
"""


def star_top_titles(fact_sales: DataFrame, dim_movie: DataFrame, k: int = 10) -> DataFrame:
    """The top titles answered from the star: the sales fact joined to the movie
    dimension. It equals ``top_titles`` over the normalised tables."""
    sales = fact_sales.join(dim_movie.select("movie_key", "title"), "movie_key")
    revenue = sales.groupBy("title").agg(F.sum("sales_amount").alias("revenue"))
    return top_k(revenue, k, F.desc("revenue"), F.asc("title"))


def star_top_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``star_top_titles`` over the tables under ``data_dir``."""
    star = rental_star(*_t(spark, data_dir, "payments", "rentals", "inventory", "films", "renters", "stores"),
                       with_keys=False)
    return star_top_titles(star["fact_sales"], star["dim_movie"])


DAY_MICROS = 86_400_000_000


def late_returns(rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """Late rentals and their whole overdue days per store and month of return."""
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    over = micros("return_date") - micros("rental_date") - F.col("rental_duration").cast("long") * DAY_MICROS
    late = (rentals.select("inventory_id", "rental_date", "return_date")
            .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
            .join(films.select("film_id", "rental_duration"), "film_id")
            .withColumn("over", over).where("over > 0"))
    return late.groupBy("store_id", F.year("return_date").alias("year"), F.month("return_date").alias("month")).agg(
        F.count("*").alias("late_returns"), F.sum(F.floor(F.col("over") / DAY_MICROS)).alias("overdue_days"))


def late_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals returned after the film's allowed days, per store and month."""
    return late_returns(*(read_table(spark, data_dir, t) for t in ("rentals", "inventory", "films")))
