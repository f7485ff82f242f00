"""Star-schema benchmark queries and a product-review ranking over order data.

``lineorder`` is the order line joined to its order: order date, quantity, extended
price, discount in whole percent and revenue. Dimensions (part, supplier, customer,
nation, region) are small next to it; Spark broadcasts them when their measured
size allows. Filters on the order date and quantity reach the Parquet scans.
The SSB "distribution key" comparison maps to co-locating lineorder and its join
partner by bucketing both on the join key (``ssb_colocated_bucketed_job``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.ranking import top_k
from lakeshore.sources.tables import load_tables


def lineorder(lineitem: DataFrame, orders: DataFrame, first_day: str | None = None,
              end_day: str | None = None) -> DataFrame:
    """Order lines with the order's date and customer; discount as whole percent.

    ``first_day``/``end_day`` (``yyyy-MM-dd``, end excluded) restrict orders by their
    date on the raw timestamp column, so the range reaches the Parquet scan and the
    join only sees the orders in range.
    """
    if first_day:
        orders = orders.where(F.col("o_orderdate") >= F.lit(first_day).cast("timestamp_ntz"))
    if end_day:
        orders = orders.where(F.col("o_orderdate") < F.lit(end_day).cast("timestamp_ntz"))
    o = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.to_date("o_orderdate").alias("order_date"),
                      F.col("o_custkey").alias("custkey"))
    return lineitem.join(o, "l_orderkey").select(
        "order_date", "custkey", F.col("l_partkey").alias("partkey"), F.col("l_suppkey").alias("suppkey"),
        F.col("l_quantity").alias("quantity"), F.col("l_extendedprice").alias("extendedprice"),
        F.round(F.col("l_discount") * 100).cast("int").alias("discount"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))


def ssb_one_dim(lo: DataFrame, year: int = 1997, discount=(1, 3), max_quantity: float = 24) -> DataFrame:
    """Discount revenue for one year, a discount band and quantities below a bound."""
    picked = lo.where((F.year("order_date") == year) & F.col("discount").between(*discount)
                      & (F.col("quantity") < max_quantity))
    return picked.agg(F.sum(F.col("extendedprice") * F.col("discount")).alias("revenue"))


def ssb_two_dim(lo: DataFrame, part: DataFrame, supplier: DataFrame, nation: DataFrame, region: DataFrame,
                category: str = "PROMO", supplier_region: str = "AMERICA") -> DataFrame:
    """Revenue by order year and brand for one part category and one supplier region."""
    parts = part.where(F.col("p_type") == category).select(F.col("p_partkey").alias("partkey"), "p_brand")
    regions = region.where(F.col("r_name") == supplier_region).select(F.col("r_regionkey").alias("n_regionkey"))
    nations = nation.join(regions, "n_regionkey", "left_semi").select(F.col("n_nationkey").alias("s_nationkey"))
    sups = supplier.join(nations, "s_nationkey", "left_semi").select(F.col("s_suppkey").alias("suppkey"))
    joined = lo.join(parts, "partkey").join(sups, "suppkey", "left_semi")
    return (joined.groupBy(F.year("order_date").alias("year"), F.col("p_brand").alias("brand"))
                  .agg(F.sum("revenue").alias("revenue")))


def ssb_drill(lo: DataFrame, customer: DataFrame, supplier: DataFrame, nation: DataFrame,
              cities=("NATION_1", "NATION_5"), year: int = 1997, month: int = 12) -> DataFrame:
    """Revenue between chosen customer and supplier cities in one month, by city pair and year."""
    city = nation.where(F.col("n_name").isin(*cities)).select("n_nationkey", "n_name")
    cust = customer.join(city, customer.c_nationkey == city.n_nationkey).select(
        F.col("c_custkey").alias("custkey"), F.col("n_name").alias("customer_city"))
    sup = supplier.join(city, supplier.s_nationkey == city.n_nationkey).select(
        F.col("s_suppkey").alias("suppkey"), F.col("n_name").alias("supplier_city"))
    picked = lo.where((F.year("order_date") == year) & (F.month("order_date") == month))
    joined = picked.join(cust, "custkey").join(sup, "suppkey")
    return (joined.groupBy("customer_city", "supplier_city", F.year("order_date").alias("year"))
                  .agg(F.sum("revenue").alias("revenue")))


def ssb_colocated(lo: DataFrame, part: DataFrame) -> DataFrame:
    """Discount revenue per order date for lines whose part exists."""
    known = lo.join(part.select(F.col("p_partkey").alias("partkey")), "partkey", "left_semi")
    return known.groupBy("order_date").agg(F.sum(F.col("extendedprice") * F.col("discount")).alias("revenue"))


def reviews(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Stand-in product reviews: one per order line with a known part."""
    p = part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("product_title"))
    return lineitem.join(p, "l_partkey").select(
        F.to_date("l_shipdate").alias("review_date"),
        ((F.col("l_quantity").cast("int") % 5) + 1).alias("rating"), "product_title")


def top_rated_products(rev: DataFrame, start: str = "1995-01-01", end: str = "1996-01-01", k: int = 20) -> DataFrame:
    """The ``k`` titles with the best mean rating in a date range (both ends included)."""
    picked = rev.where(F.col("review_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    per_title = picked.groupBy("product_title").agg(F.avg("rating").alias("avg_rating"),
                                                    F.count(F.lit(1)).alias("reviews"))
    return top_k(per_title, k, F.desc("avg_rating"), F.asc_nulls_first("product_title"))


def _lo(spark, data_dir, first_day=None, end_day=None):
    t = load_tables(spark, data_dir, "lineitem", "orders")
    return lineorder(t["lineitem"], t["orders"], first_day, end_day)


def ssb_one_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``ssb_one_dim`` over the tables under ``data_dir``."""
    return ssb_one_dim(_lo(spark, data_dir, "1997-01-01", "1998-01-01"))


def ssb_two_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``ssb_two_dim`` over the tables under ``data_dir``."""
    t = load_tables(spark, data_dir, "lineitem", "orders", "part", "supplier", "nation", "region")
    # Only lines of the category's parts need their order.
    parts = t["part"].where(F.col("p_type") == "PROMO").select(F.col("p_partkey").alias("l_partkey"))
    lines = t["lineitem"].join(parts, "l_partkey", "left_semi")
    return ssb_two_dim(lineorder(lines, t["orders"]), t["part"], t["supplier"], t["nation"], t["region"], "PROMO")


def ssb_drill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``ssb_drill`` over the tables under ``data_dir``."""
    t = load_tables(spark, data_dir, "customer", "supplier", "nation")
    return ssb_drill(_lo(spark, data_dir, "1997-12-01", "1998-01-01"), t["customer"], t["supplier"], t["nation"])


def ssb_colocated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``ssb_colocated`` over the tables under ``data_dir``."""
    return ssb_colocated(_lo(spark, data_dir), load_tables(spark, data_dir, "part")["part"])


def ssb_colocated_bucketed_job(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """``ssb_colocated`` over lineorder and part stored bucketed on the part key with the
    same bucket count, so the join reads matching buckets without a shuffle."""
    from lakeshore.operators.loading import write_bucketed
    from lakeshore.session import stable_output_dir

    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = stable_output_dir(spark, "ssb_bucketed", data_dir)
    part = load_tables(spark, data_dir, "part")["part"]
    lo_b = write_bucketed(spark, _lo(spark, data_dir), "lineorder_by_part", f"{root}/lineorder", ["partkey"], n,
                          ["partkey"])
    part_b = write_bucketed(spark, part.select(F.col("p_partkey").alias("partkey")), "part_by_key",
                            f"{root}/part", ["partkey"], n, ["partkey"])
    known = lo_b.join(part_b, "partkey", "left_semi")
    return known.groupBy("order_date").agg(F.sum(F.col("extendedprice") * F.col("discount")).alias("revenue"))


def top_rated_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``top_rated_products`` over the tables under ``data_dir``."""
    t = load_tables(spark, data_dir, "lineitem", "part")
    return top_rated_products(reviews(t["lineitem"], t["part"]))


_LINEORDER_SQL = """
WITH lo AS (
  SELECT CAST(o.o_orderdate AS DATE) AS order_date, o.o_custkey AS custkey, l.l_partkey AS partkey,
         l.l_suppkey AS suppkey, l.l_quantity AS quantity, l.l_extendedprice AS extendedprice,
         CAST(round(l.l_discount * 100) AS INTEGER) AS discount, l.l_extendedprice * (1 - l.l_discount) AS revenue
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
)
"""

SSB_ONE_DIM_SQL = _LINEORDER_SQL + """
SELECT sum(extendedprice * discount) AS revenue FROM lo
WHERE year(order_date) = 1997 AND discount BETWEEN 1 AND 3 AND quantity < 24
"""

SSB_TWO_DIM_SQL = _LINEORDER_SQL + """
SELECT CAST(year(lo.order_date) AS INTEGER) AS year, p.p_brand AS brand, sum(lo.revenue) AS revenue
FROM lo JOIN part p ON lo.partkey = p.p_partkey JOIN supplier s ON lo.suppkey = s.s_suppkey
JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE p.p_type = 'PROMO' AND r.r_name = 'AMERICA' GROUP BY 1, 2
"""

SSB_DRILL_SQL = _LINEORDER_SQL + """
SELECT cn.n_name AS customer_city, sn.n_name AS supplier_city, CAST(year(lo.order_date) AS INTEGER) AS year,
       sum(lo.revenue) AS revenue
FROM lo JOIN customer c ON lo.custkey = c.c_custkey JOIN nation cn ON c.c_nationkey = cn.n_nationkey
JOIN supplier s ON lo.suppkey = s.s_suppkey JOIN nation sn ON s.s_nationkey = sn.n_nationkey
WHERE cn.n_name IN ('NATION_1', 'NATION_5') AND sn.n_name IN ('NATION_1', 'NATION_5')
  AND year(lo.order_date) = 1997 AND month(lo.order_date) = 12
GROUP BY 1, 2, 3
"""

SSB_COLOCATED_SQL = _LINEORDER_SQL + """
SELECT order_date, sum(extendedprice * discount) AS revenue FROM lo
WHERE partkey IN (SELECT p_partkey FROM part) GROUP BY order_date
"""

TOP_RATED_PRODUCTS_SQL = """
SELECT p.p_name AS product_title, avg((CAST(trunc(l.l_quantity) AS INTEGER) % 5) + 1) AS avg_rating, count(*) AS reviews
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
WHERE CAST(l.l_shipdate AS DATE) BETWEEN DATE '1995-01-01' AND DATE '1996-01-01'
GROUP BY 1 ORDER BY avg_rating DESC, product_title NULLS FIRST LIMIT 20
"""
