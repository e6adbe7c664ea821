"""Buyer analytics: purchase history, spend summaries and order details for all buyers.

Order lines may be delivered twice; every operator here works on distinct
lines.  Aggregations are done per order first and joined to order headers
afterwards, so the wide line table is shuffled once on its own key.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.money import line_value, wide
from marketspark.functions.ranking import HOT_KEY_ROWS, number_rows, top_k
from marketspark.functions.tasks import crowded, deal, deal_crowded
from marketspark.functions.text import contains, full_name
from marketspark.sources.scratch import Scratch
from marketspark.sources.tables import Marketplace

UNKNOWN_SELLER = "Unknown Seller"
UNCATEGORIZED = "Uncategorized"


def _orders(m: Marketplace) -> DataFrame:
    return m.order_headers.select(
        F.col("id").alias("order_id"), "user_id", "order_date", F.col("status").alias("order_status"), "total_amount"
    )


def _line_status(c: str = "fulfillment_status"):
    """Missing or empty line status shows as 'pending'."""
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("pending")).otherwise(F.col(c))


# What each sort of the history page compares: values as stored, not as displayed.
HISTORY_SORTS = {
    "date": "order_date",
    "amount": "total_amount",
    "name": "product_name",
    "status": "fulfillment_status",
    "quantity": "quantity",
    "seller": "firstname",
}


def _history_lines(m: Marketplace) -> DataFrame:
    """Distinct lines of known orders and products, with the seller's name where there is one."""
    lines = m.lines_with(
        _orders(m), "product_id", "seller_id", "quantity", "price", "fulfillment_status", "fulfilled_date"
    ).withColumnRenamed("id", "line_id")
    products = m.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    sellers = m.accounts.select(F.col("id").alias("seller_id"), "firstname", "lastname")
    if crowded(m.spark, m.order_lines.count()):
        # Streams the lines past the names of a task's products or sellers instead of sorting all of them twice.
        products, sellers = products.hint("shuffle_hash"), sellers.hint("shuffle_hash")
    return lines.join(products, "product_id").join(sellers, "seller_id", "left")


def purchase_history(
    m: Marketplace,
    status: str | None = None,
    search: str | None = None,
    date_from: date | datetime | None = None,
    date_to: date | datetime | None = None,
    seller: str | int | None = None,
    sort: str = "date",
    descending: bool = True,
) -> DataFrame:
    """Every buyer's order lines with product, seller and order facts.

    Optional filters: line status ('all' disables), product-name substring,
    inclusive order-date bounds (a date bound means its midnight), and seller id
    (a non-integer seller matches nothing).  position numbers each buyer's rows
    by ``sort``, one of ``HISTORY_SORTS`` (any other means date), newest order
    first unless asked otherwise; ties by line id.
    """
    rows = _history_lines(m)
    key = F.col(HISTORY_SORTS.get(sort, "order_date"))
    item_total = line_value("price", "quantity")
    named = F.coalesce((F.col("firstname") != "") & (F.col("lastname") != ""), F.lit(False))
    rows = rows.select(
        "user_id",
        "order_id",
        "line_id",
        F.col("order_date").alias("time_purchased"),
        "product_id",
        "product_name",
        F.col("price").alias("product_price"),
        F.when(F.col("quantity") == 0, F.lit(1)).otherwise(F.col("quantity")).cast("int").alias("num_items"),
        _line_status().alias("status"),
        wide(F.when(F.col("total_amount") == 0, item_total).otherwise(F.col("total_amount"))).alias("order_total"),
        item_total.alias("item_total"),
        "seller_id",
        F.when(named, full_name()).otherwise(F.lit(UNKNOWN_SELLER)).alias("seller_name"),
        F.col("fulfilled_date").alias("fulfillment_date"),
        key.alias("_sort"),
    )
    if status and status != "all":
        rows = rows.where(F.col("status") == status)
    if search:
        rows = rows.where(contains("product_name", search))
    if date_from is not None:
        rows = rows.where(F.col("time_purchased") >= F.lit(_as_ts(date_from)))
    if date_to is not None:
        rows = rows.where(F.col("time_purchased") <= F.lit(_as_ts(date_to)))
    if seller is not None:
        try:
            rows = rows.where(F.col("seller_id") == int(str(seller).strip()))
        except ValueError:
            rows = rows.where(F.lit(False))
    order = F.col("_sort").desc_nulls_first() if descending else F.col("_sort").asc_nulls_last()
    rows = deal_crowded(rows, m.order_lines.count(), "user_id")
    numbered = number_rows(rows, ["user_id"], [order, F.col("line_id").asc()], bounded_by=m.table("order_lines"))
    return numbered.drop("_sort").withColumn("position", F.col("position").cast("int"))


def purchase_history_sorts(m: Marketplace, large: int = HOT_KEY_ROWS) -> DataFrame:
    """user_id, line_id and the line's position under every sort of the history page, both ways.

    One distribution by buyer serves all twelve positions: a descending position
    follows from the ascending one and the number of equal values.  Buyers with
    more than ``large`` lines are numbered across many tasks instead.
    """
    stored = {name: F.col(column).alias(name) for name, column in HISTORY_SORTS.items()}
    scratch = Scratch(m.spark, "history-sorts")
    rows = scratch.keep(_history_lines(m).select("user_id", "line_id", *stored.values()), "lines")
    rows = rows.where("user_id IS NOT NULL")
    # At most rows / large buyers.
    hot = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > large).select("user_id")
    hot = scratch.keep(hot, "large-buyers")
    positions = [f"{name}_{way}" for name in stored for way in ("asc", "desc")]
    usual = deal(rows.join(F.broadcast(hot), "user_id", "left_anti"), rows.count(), "user_id")
    usual = usual.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    for name in stored:
        value = F.col(name).asc_nulls_last()
        by_value = Window.partitionBy("user_id").orderBy(value)
        usual = usual.withColumn(f"{name}_asc", F.row_number().over(Window.partitionBy("user_id").orderBy(value, "line_id")))
        below = F.rank().over(by_value) - 1
        equal = F.count(F.lit(1)).over(by_value.rangeBetween(Window.currentRow, Window.currentRow))
        usual = usual.withColumn(f"{name}_desc", F.col("_n") - 2 * below - equal + F.col(f"{name}_asc"))
    told = usual.select("user_id", "line_id", *[F.col(p).cast("int") for p in positions])
    if hot.isEmpty():
        return told
    big = rows.join(F.broadcast(hot), "user_id", "left_semi")
    for name in stored:
        for way, value in (("asc", F.col(name).asc_nulls_last()), ("desc", F.col(name).desc_nulls_first())):
            big = number_rows(big, ["user_id"], [value, F.col("line_id").asc()], f"{name}_{way}", hot_rows=large)
    return told.unionByName(big.select("user_id", "line_id", *[F.col(p).cast("int") for p in positions]))


def buyer_retention(m: Marketplace) -> DataFrame:
    """Per month of first order (cohort) and later month: buyers who ordered, their share and what they spent."""
    months = m.order_headers.groupBy("user_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("total_amount").alias("spent")
    )
    # A buyer has one row per month by now.
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    cells = months.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_buyers"), wide(F.sum("spent")).alias("spent"))
    sizes = cells.where("month = cohort").select("cohort", F.col("active_buyers").alias("cohort_size"))
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    return cells.join(sizes, "cohort").select(
        "cohort", "month", since.cast("int").alias("months_since"), "cohort_size", "active_buyers",
        (F.col("active_buyers") / F.col("cohort_size")).alias("retention"), "spent",
    )


def _as_ts(v: date | datetime) -> datetime:
    return v if isinstance(v, datetime) else datetime(v.year, v.month, v.day)


def recent_purchases(m: Marketplace, k: int = 10) -> DataFrame:
    """Each buyer's k latest purchased lines (lines, not orders)."""
    rows = (
        m.lines.select(F.col("id").alias("line_id"), "order_id", "product_id", "price")
        .join(_orders(m).select("order_id", "user_id", "order_date"), "order_id")
        .join(m.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "product_id")
    )
    kept = top_k(rows, ["user_id"], [F.col("order_date").desc(), F.col("line_id").asc()], k)
    return kept.select(
        "user_id", F.col("position").cast("int"), "line_id", "order_id", "product_name", "price", "order_date"
    )


def purchase_summary(m: Marketplace) -> DataFrame:
    """Per account: orders with lines, line count, spend and fulfilment counts.

    total_spent adds each order's total once per line, as the shop's profile
    page always did; total_spent_dedup adds it once per order.  The fulfilled
    and pending figures count lines, so fulfilled_pct may pass 100.
    """
    per_order = m.lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("fulfillment_status") == "fulfilled").alias("n_fulfilled"),
        F.count_if(F.col("fulfillment_status") == "pending").alias("n_pending"),
    )
    per_user = (
        per_order.join(_orders(m).select("order_id", "user_id", "total_amount"), "order_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("n_lines").alias("total_items"),
            F.sum(F.col("total_amount") * F.col("n_lines")).alias("total_spent"),
            F.sum("total_amount").alias("total_spent_dedup"),
            F.sum("n_fulfilled").alias("fulfilled_orders"),
            F.sum("n_pending").alias("pending_orders"),
        )
    )
    zero = F.lit(0)
    out = m.accounts.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("total_orders", zero).cast("long").alias("total_orders"),
        F.coalesce("total_items", zero).cast("long").alias("total_items"),
        wide(F.coalesce("total_spent", zero)).alias("total_spent"),
        wide(F.coalesce("total_spent_dedup", zero)).alias("total_spent_dedup"),
        F.coalesce("fulfilled_orders", zero).cast("long").alias("fulfilled_orders"),
        F.coalesce("pending_orders", zero).cast("long").alias("pending_orders"),
        F.coalesce(
            F.floor(F.try_divide(F.col("fulfilled_orders") * 100, F.col("total_orders"))), zero
        ).cast("long").alias("fulfilled_pct"),
    )


def spending_by_category(m: Marketplace) -> DataFrame:
    """Per buyer and category: line revenue and distinct orders."""
    cats = m.categories.select(F.col("id").alias("category_id"), F.col("name").alias("_cat"))
    products = (
        m.products.select(F.col("id").alias("product_id"), "category_id")
        .join(cats, "category_id", "left")
        .select("product_id", F.coalesce("_cat", F.lit(UNCATEGORIZED)).alias("category"))
    )
    rows = (
        m.lines_with(_orders(m).select("order_id", "user_id"), "product_id", "price", "quantity")
        .join(products, "product_id")
    )
    order = ["user_id", "category", "order_id"]
    per_order = deal(rows, m.table("order_lines").count(), *order).groupBy(*order).agg(
        F.sum(F.col("price") * F.col("quantity")).alias("spent")
    )
    agg = per_order.groupBy("user_id", "category").agg(
        wide(F.sum("spent")).alias("total_spent"), F.count(F.lit(1)).alias("num_orders")
    )
    # A buyer has at most one row per category.
    return number_rows(
        agg, ["user_id"], [F.col("total_spent").desc(), F.col("category").asc()], hot_rows=0
    ).withColumn("position", F.col("position").cast("int"))


def spending_timeline(m: Marketplace, n: int = 10) -> DataFrame:
    """Each buyer's spend on their latest n days with orders, oldest first."""
    per_day = (
        m.lines_with(_orders(m).select("order_id", "user_id", "order_date"), "price", "quantity")
        .groupBy("user_id", F.to_date("order_date").alias("day"))
        .agg(wide(F.sum(F.col("price") * F.col("quantity"))).alias("total_spent"))
    )
    latest = top_k(per_day, ["user_id"], [F.col("day").desc()], n, name="_recent")
    return number_rows(latest.drop("_recent"), ["user_id"], [F.col("day").asc()], hot_rows=0).withColumn(
        "position", F.col("position").cast("int")
    )


ITEM_FIELDS = ["line_id", "product_id", "product_name", "image_url", "price", "quantity", "item_total", "seller_id"]


def order_details(m: Marketplace, requests: DataFrame | None = None) -> DataFrame:
    """Each order with at least one line of a known product, with its lines nested.

    status and fulfillment_date come from the order's lowest-id line;
    total_amount falls back to the sum of item totals when recorded as 0.
    ``requests`` (order_id, user_id) restricts to orders owned by that user.
    """
    products = m.products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "image_url"
    )
    qty = F.when(F.col("quantity") == 0, F.lit(1)).otherwise(F.col("quantity")).cast("int")
    items = m.lines.join(products, "product_id").select(
        F.col("id").alias("line_id"),
        "order_id",
        "product_id",
        "product_name",
        "image_url",
        "price",
        qty.alias("quantity"),
        line_value("price", qty).alias("item_total"),
        "seller_id",
        _line_status().alias("_status"),
        "fulfilled_date",
    )
    per_order = items.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(*ITEM_FIELDS))).alias("items"),
        F.min_by(F.struct("_status", "fulfilled_date"), "line_id").alias("_first"),
        F.sum("item_total").alias("_items_total"),
    )
    orders = _orders(m)
    if requests is not None:
        orders = orders.join(requests.select("order_id", "user_id"), ["order_id", "user_id"], "left_semi")
    return per_order.join(orders, "order_id").select(
        "order_id",
        "user_id",
        "order_date",
        wide(F.when(F.col("total_amount") == 0, F.col("_items_total")).otherwise(F.col("total_amount"))).alias(
            "total_amount"
        ),
        F.col("_first._status").alias("status"),
        F.col("_first.fulfilled_date").alias("fulfillment_date"),
        "items",
    )


def order_status_counts(m: Marketplace) -> DataFrame:
    """Per buyer and header status (as stored, NULL its own group): order count."""
    return m.order_headers.groupBy("user_id", "status").agg(F.count(F.lit(1)).alias("count"))


def buyer_sellers(m: Marketplace) -> DataFrame:
    """Distinct known sellers each buyer ordered from, by first, last name, id."""
    pairs = (
        m.table("order_lines").select("order_id", "seller_id")
        .join(_orders(m).select("order_id", "user_id"), "order_id")
        .select("user_id", "seller_id")
        .distinct()
    )
    sellers = m.accounts.select(F.col("id").alias("seller_id"), "firstname", "lastname")
    named = pairs.join(sellers, "seller_id").withColumn("name", full_name())
    return number_rows(
        named, ["user_id"], [F.col("firstname").asc(), F.col("lastname").asc(), F.col("seller_id").asc()],
        bounded_by=m.table("order_lines"),
    ).select("user_id", "seller_id", "name", F.col("position").cast("int"))
