"""From the raw wide feed to warehouse rows.

The feed is one line per outlet hour with one text cell per product code.
These operators reshape it into sale lines and build the dimensions.  All are
narrow column expressions except where noted: line de-duplication and the
final numbering shuffle, the product lookup joins a fixed-size catalog, and
the customer draw joins the customer dimension on a hashed ordinal.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dispensary.functions.calendar import weekday_name
from dispensary.functions.cells import cell_quantity, cell_reason
from dispensary.functions.hashing import uniform_choice, uniform_int
from dispensary.functions.timeparse import parse_datetime
from dispensary.model import CUSTOMER_TYPES, SALES_COLUMNS, Star, conform
from dispensary.operators.numbering import consecutive_ids, staged
from dispensary.sources.feed import FEED_CODES, non_numeric_cells

log = logging.getLogger(__name__)

CUSTOMER_SEED = 42


# ------------------------------------------------------------------ parsing
def parse_timestamps(feed: DataFrame, day_first: bool = False, col: str = "datum") -> DataFrame:
    """feed_file, line_no, the datum text and its parsed ``sale_datetime`` (NULL when unparseable)."""
    return feed.select("feed_file", "line_no", col, parse_datetime(F.col(col), day_first).alias("sale_datetime"))


def unpivot_quantities(feed: DataFrame, codes: list[str] = FEED_CODES, ids: tuple[str, ...] = ("feed_file", "line_no")) -> DataFrame:
    """Wide to long: one row per feed line and code column, quantity read as a plain decimal or NULL.

    Spark plans this as a single ``Expand``: no shuffle, one pass.
    """
    long = feed.select(*ids, *[F.col(c).cast("string").alias(c) for c in codes]).unpivot(
        list(ids), codes, "code", "cell"
    )
    return long.select(
        *ids, F.upper(F.col("code")).alias("product_code"), cell_quantity(F.col("cell")).alias("quantity")
    )


def keep_positive(long: DataFrame) -> DataFrame:
    """Only cells whose quantity is a number above zero; NULL, zero and negative cells vanish."""
    return long.where(F.col("quantity") > 0)


def lookup_products(cells: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product_id and unit_price by exact product_code; unknown codes keep NULLs."""
    return cells.join(products.select("product_code", "product_id", "unit_price"), "product_code", "left").select(
        *[c for c in cells.columns], "product_id", "unit_price"
    )


def rejected_cells(feed: DataFrame, codes: list[str] = FEED_CODES) -> DataFrame:
    """Count per product code and reason the cells that produce no sale line."""
    long = feed.select(*[F.col(c).cast("string").alias(c) for c in codes]).unpivot([], codes, "code", "cell")
    return (
        long.select(F.upper(F.col("code")).alias("product_code"), cell_reason(F.col("cell")).alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("product_code", "reason")
        .agg(F.count(F.lit(1)).alias("cells"))
        .orderBy("product_code", "reason")
    )


# ------------------------------------------------------------------ pricing
def line_revenue(quantity, unit_price) -> F.Column:
    """Quantity times price, exact, rounded half to even to cents."""
    return F.bround(quantity * unit_price, 2).cast("decimal(18,2)")


def compute_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """sale_id, quantity, the product's unit_price and revenue recomputed from them."""
    priced = sales.select("sale_id", "product_id", "quantity").join(
        products.select("product_id", "unit_price"), "product_id", "left"
    )
    return priced.select(
        "sale_id", "quantity", "unit_price", line_revenue(F.col("quantity"), F.col("unit_price")).alias("revenue")
    )


# ----------------------------------------------------------------- calendar
def attach_calendar(sales: DataFrame, derive: bool = True) -> DataFrame:
    """sale_id, sale_datetime and its calendar; derived from the timestamp when ``derive``."""
    ts = F.col("sale_datetime")
    if not derive:
        return sales.select("sale_id", "sale_datetime", "year", "month", "hour", "weekday")
    return sales.select(
        "sale_id",
        "sale_datetime",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.hour(ts).alias("hour"),
        weekday_name(ts).alias("weekday"),
    )


# ---------------------------------------------------------- keys and draws
def assign_customers(sales: DataFrame, n: int = 20, seed: int = CUSTOMER_SEED) -> DataFrame:
    """sale_id and a customer id in 1..n drawn from a hash of the seed and the sale id."""
    return sales.select(
        "sale_id", (uniform_int(n, seed, "customer", F.col("sale_id")) + 1).cast("bigint").alias("customer_id")
    )


def assign_surrogate_keys(sales: DataFrame, start: int = 1) -> DataFrame:
    """new_id = start, start+1, ... in order of time, product, customer, quantity, revenue, sale id.

    NULLs sort first.  Numbered with range partitions and broadcast partition
    offsets, never a single-task window.
    """
    order = ["sale_datetime", "product_id", "customer_id", "quantity", "revenue", "sale_id"]
    numbered = consecutive_ids(sales.select(*order), order, out="new_id", start=start)
    return numbered.select("new_id", "sale_id", "sale_datetime", "product_id")


# --------------------------------------------------------------- dimensions
def build_products(catalog: DataFrame) -> DataFrame:
    """Number a code-keyed catalog 1, 2, ... in product_code order; values are copied unchanged."""
    cols = ["product_code", "product_name", "category", "therapeutic_class", "unit_price"]
    numbered = consecutive_ids(catalog.select(*cols), ["product_code"], out="product_id")
    return numbered.select("product_id", *cols)


def build_regions(regions: DataFrame, country: str = "Estavia") -> DataFrame:
    """Number regions 1, 2, ... in region_name order and give every region one country."""
    numbered = consecutive_ids(regions.select("region_name", "zone"), ["region_name"], out="region_id")
    return numbered.select("region_id", "region_name", F.lit(country).alias("country"), "zone")


def build_customers(keys: DataFrame, n_hospitals: int = 8, n_regions: int = 5, seed: int = CUSTOMER_SEED) -> DataFrame:
    """Fill in a customer dimension for a table of distinct customer_id keys.

    The r-th key in ascending order is named ``Hospital X`` for r <= n_hospitals
    and ``Pharmacy X`` after, X being the letter with code 64 + r up to 26 and
    the number r beyond.  Type and region are seeded uniform draws from the key,
    independent of the name.
    """
    ranked = consecutive_ids(keys.select("customer_id").distinct(), ["customer_id"], out="r")
    r = F.col("r")
    label = F.when(r <= 26, F.char(r + 64)).otherwise(r.cast("string"))
    name = F.concat(F.when(r <= n_hospitals, F.lit("Hospital ")).otherwise(F.lit("Pharmacy ")), label)
    key = F.col("customer_id")
    return ranked.select(
        "customer_id",
        name.alias("customer_name"),
        uniform_choice(CUSTOMER_TYPES, seed, "customer_type", key).alias("customer_type"),
        (uniform_int(n_regions, seed, "region", key) + 1).cast("bigint").alias("region_id"),
    )


# ------------------------------------------------------------- feed to fact
def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per feed line (feed_file, line_no): the copy that arrived first.

    A re-delivered file repeats its lines with a later ``arrived_at``; the
    earliest copy wins, remaining ties broken by the line's content so the
    choice is repeatable.  The feed is read once and shuffled once.
    """
    keys = ["feed_file", "line_no"]
    others = [c for c in feed.columns if c not in (*keys, "arrived_at")]
    first = feed.groupBy(*keys).agg(F.min(F.struct("arrived_at", *others)).alias("__first"))
    return first.select(*keys, "__first.*")


def numbered_customers(customers: DataFrame) -> DataFrame:
    """customer_id and its ordinal ``__ord`` = 0..C-1 in id order, staged once for repeated draws."""
    return consecutive_ids(customers.select("customer_id"), ["customer_id"], out="__ord", start=0)


def draw_customers(
    lines: DataFrame, customers: DataFrame, seed: int = CUSTOMER_SEED, numbered: DataFrame | None = None
) -> DataFrame:
    """Give each (feed_file, line_no, product_code) an existing customer, the same on every run.

    Customers are numbered 0..C-1 in id order; a line's ordinal is a seeded
    hash modulo C, joined back to the numbered customers.  The join key is a
    hash, so no customer becomes a hot key.  Pass ``numbered`` (from
    :func:`numbered_customers`) to reuse one numbering across many batches.
    """
    numbered = numbered if numbered is not None else numbered_customers(customers)
    count = numbered.agg(F.count(F.lit(1)).alias("n")).scalar()
    draw = uniform_int(count, seed, "feed_customer", F.col("feed_file"), F.col("line_no"), F.col("product_code"))
    return lines.withColumn("__ord", draw).join(numbered, "__ord").drop("__ord")


def feed_hours(feed: DataFrame, day_first: bool = False, codes: list[str] = FEED_CODES) -> DataFrame:
    """The first copy of each feed line, reduced to what a load needs.

    Columns feed_file, line_no, arrived_at, datum, its parsed ``sale_datetime`` (NULL when unreadable),
    the copied calendar, ``cells`` (code and quantity of the cells above zero) and ``not_numeric``, the
    number of cells that are neither blank nor a number.  Cells are read before the copies are
    compared, so most of a line, which is zeros, never enters the shuffle.
    """
    # Most cells are "0", which needs no look at its digits.
    quantity = lambda c: F.when(F.col(c) != "0", cell_quantity(F.col(c)))
    quantities = F.array(*(F.struct(F.lit(c.upper()).alias("product_code"), quantity(c).alias("quantity")) for c in codes))
    return first_deliveries(
        feed.select(
            "feed_file",
            "line_no",
            "arrived_at",
            "datum",
            parse_datetime(F.col("datum"), day_first).alias("sale_datetime"),
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.col("hour").cast("int").alias("hour"),
            F.col("weekday_name").cast("string").alias("weekday"),
            F.filter(quantities, lambda x: x["quantity"] > 0).alias("cells"),
            non_numeric_cells(codes).alias("not_numeric"),
        )
    )


def priced_lines(hours: DataFrame, products: DataFrame) -> DataFrame:
    """Priced sale lines of :func:`feed_hours`, one for each cell above zero of a line with a readable time."""
    lines = hours.where("sale_datetime IS NOT NULL").select(
        "feed_file", "line_no", "sale_datetime", "year", "month", "hour", "weekday", F.inline("cells")
    )
    priced = lines.join(products.select("product_code", "product_id", "unit_price"), "product_code")
    return priced.withColumn("revenue", line_revenue(F.col("quantity"), F.col("unit_price")))


def feed_sale_lines(feed: DataFrame, products: DataFrame, day_first: bool = False, codes: list[str] = FEED_CODES) -> DataFrame:
    """Priced sale lines of a feed, before customers and ids are attached.

    One row per distinct line and code whose cell is a decimal above zero and
    whose datum parses; columns feed_file, line_no, product_code, product_id,
    sale_datetime, quantity, unit_price, revenue and the copied calendar.
    """
    return priced_lines(feed_hours(feed, day_first, codes), products)


def stage_hours(feed: DataFrame, day_first: bool = False) -> DataFrame:
    """:func:`feed_hours` written once as an intermediate table, so that the feed is read only once.

    The cells of first copies that are dropped because they are no numbers are counted while
    writing, and logged.
    """
    dropped = Observation()
    hours = staged(feed_hours(feed, day_first).observe(dropped, F.sum("not_numeric").alias("cells")))
    log.warning("%d quantity cells are not numeric and count as missing", dropped.get["cells"] or 0)
    return hours


def number_sales(hours: DataFrame, products: DataFrame, customers: DataFrame, start_id: int = 1, seed: int = CUSTOMER_SEED) -> DataFrame:
    """The fact rows of :func:`feed_hours`, with customers and consecutive sale ids.

    sale_id runs from ``start_id`` in order of sale_datetime, product_id,
    feed_file, line_no.
    """
    lines = draw_customers(priced_lines(hours, products), customers, seed)
    numbered = consecutive_ids(
        lines, ["sale_datetime", "product_id", "feed_file", "line_no"], out="sale_id", start=start_id
    )
    return conform(numbered, SALES_COLUMNS)


def build_sales(
    feed: DataFrame, products: DataFrame, customers: DataFrame, day_first: bool = False, start_id: int = 1, seed: int = CUSTOMER_SEED
) -> DataFrame:
    """The fact built from a raw feed: sale lines with customers and consecutive sale ids.

    The cells dropped because they are no numbers are counted and logged.
    """
    return number_sales(stage_hours(feed, day_first), products, customers, start_id, seed)


def build_star(feed: DataFrame, products: DataFrame, regions: DataFrame, customers: DataFrame, day_first: bool = False) -> Star:
    """The warehouse star: the given dimensions and the fact built from the feed (see :func:`build_sales`)."""
    return Star(products=products, regions=regions, customers=customers, sales=build_sales(feed, products, customers, day_first))


# --------------------------------------------------- DuckDB statements (checks)
def _duck_cell(col: str) -> str:
    t = f"trim({col})"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(20,9)) END)"


def _duck_unpivot() -> str:
    arms = " UNION ALL ".join(
        f"SELECT feed_file, line_no, '{c.upper()}' AS product_code, {_duck_cell(c)} AS quantity FROM hourly_feed"
        for c in FEED_CODES
    )
    return arms


UNPIVOT_QUANTITIES_SQL = _duck_unpivot()
KEEP_POSITIVE_SQL = f"SELECT * FROM ({_duck_unpivot()}) WHERE quantity > 0"
LOOKUP_PRODUCTS_SQL = f"""
SELECT u.feed_file, u.line_no, u.product_code, u.quantity, p.product_id, p.unit_price
FROM ({_duck_unpivot()}) u LEFT JOIN products p ON u.product_code = p.product_code WHERE u.quantity > 0
"""
COMPUTE_REVENUE_SQL = """
SELECT s.sale_id, s.quantity, p.unit_price, CAST(round_even(s.quantity * p.unit_price, 2) AS DECIMAL(18,2)) AS revenue
FROM sales_fact s LEFT JOIN products p ON s.product_id = p.product_id
"""
ATTACH_CALENDAR_SQL = """
SELECT sale_id, sale_datetime, CAST(year(sale_datetime) AS INTEGER) AS year, CAST(month(sale_datetime) AS INTEGER) AS month,
       CAST(hour(sale_datetime) AS INTEGER) AS hour, dayname(sale_datetime) AS weekday
FROM sales_fact
"""
ASSIGN_SURROGATE_KEYS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY sale_datetime NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST,
                          quantity NULLS FIRST, revenue NULLS FIRST, sale_id NULLS FIRST) AS new_id,
       sale_id, sale_datetime, product_id
FROM sales_fact
"""
BUILD_PRODUCTS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY product_code COLLATE "C") AS product_id, product_code, product_name, category,
       therapeutic_class, unit_price
FROM products
"""
BUILD_REGIONS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY region_name COLLATE "C") AS region_id, region_name, 'Estavia' AS country, zone
FROM regions
"""


def _rejected_sql() -> str:
    arms = []
    for c in FEED_CODES:
        t = f"trim({c})"
        reason = (
            f"CASE WHEN {t} IS NULL OR {t} = '' THEN 'missing' "
            f"WHEN NOT regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN 'not_numeric' "
            f"WHEN CAST({t} AS DECIMAL(20,9)) = 0 THEN 'zero' WHEN CAST({t} AS DECIMAL(20,9)) < 0 THEN 'negative' END"
        )
        arms.append(f"SELECT '{c.upper()}' AS product_code, {reason} AS reason FROM hourly_feed")
    return (
        "SELECT product_code, reason, COUNT(*) AS cells FROM (" + " UNION ALL ".join(arms) + ") "
        "WHERE reason IS NOT NULL GROUP BY 1, 2"
    )


FEED_REJECTED_CELLS_SQL = _rejected_sql()
