"""Catalog: prices, sales, ratings, search and browse for every product at once.

Three prices exist in the shop and are kept apart on purpose: the catalog
price (cheapest in-stock offer with a price, else list price), the cart price
(the chosen seller's offer price, else list price) and the wishlist price (list
price).  This module owns the catalog price.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.ranking import number_rows, top_k
from marketspark.functions.text import contains
from marketspark.schema import MONEY
from marketspark.sources.tables import Marketplace

CATALOG_COLUMNS = [
    "id",
    "name",
    "price",
    "available",
    "category",
    "description",
    "image_url",
    "creator_id",
    "total_sold",
]


def effective_price(m: Marketplace, products: DataFrame | None = None) -> DataFrame:
    """product_id, price: lowest priced in-stock offer, else the list price.

    ``products`` restricts the answer to some products; the offers are then
    semi-joined to them before aggregating.
    """
    offers = m.inventory.where((F.col("quantity") > 0) & F.col("seller_price").isNotNull())
    if products is None:
        products = m.products
    else:
        offers = offers.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    cheapest = offers.groupBy("product_id").agg(F.min("seller_price").alias("_offer"))
    return (
        products.select(F.col("id").alias("product_id"), F.col("price").alias("_list"))
        .join(cheapest, "product_id", "left")
        .select("product_id", F.coalesce("_offer", "_list").cast(MONEY).alias("price"))
    )


def units_sold(m: Marketplace) -> DataFrame:
    """product_id, total_sold over every distinct line, any status; 0 when unsold."""
    sold = m.lines.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    return (
        m.products.select(F.col("id").alias("product_id"))
        .join(sold, "product_id", "left")
        .select("product_id", F.coalesce("_sold", F.lit(0)).cast("long").alias("total_sold"))
    )


def product_rating_stats(m: Marketplace) -> DataFrame:
    """product_id, avg_rating (NULL if unreviewed), review_count (0 if unreviewed)."""
    stats = m.product_reviews.groupBy("product_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("_n")
    )
    return (
        m.products.select(F.col("id").alias("product_id"))
        .join(stats, "product_id", "left")
        .select(
            "product_id",
            F.col("avg_rating").cast("double").alias("avg_rating"),
            F.coalesce("_n", F.lit(0)).cast("long").alias("review_count"),
        )
    )


def product_catalog(m: Marketplace, ids: DataFrame | None = None, available: bool | None = None) -> DataFrame:
    """Every product with its category name ('' when none), catalog price and units sold.

    ``ids`` (a DataFrame with an ``id`` column) looks products up by id;
    ``available`` keeps only products whose flag is exactly that value.
    """
    cats = m.categories.select(F.col("id").alias("category_id"), F.col("name").alias("_cat"))
    price = effective_price(m).withColumnRenamed("product_id", "id")
    sold = units_sold(m).withColumnRenamed("product_id", "id")
    products = m.products
    if ids is not None:
        products = products.join(ids.select("id"), "id", "left_semi")
    if available is not None:
        products = products.where(F.col("available") == F.lit(available))
    return (
        products.drop("price")
        .join(cats, "category_id", "left")
        .join(price, "id", "left")
        .join(sold, "id", "left")
        .withColumn("category", F.coalesce("_cat", F.lit("")))
        .select(*CATALOG_COLUMNS)
    )


def _bound(value) -> Decimal | None:
    """A price bound as typed; negative or unparsable bounds are ignored."""
    if value is None:
        return None
    try:
        d = Decimal(str(value).strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d < 0:
        return None
    return d


def search_products(
    m: Marketplace,
    q: str | None = None,
    category: str | None = None,
    min_price=None,
    max_price=None,
    available_only: bool = True,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Catalog rows passing all filters: availability, text in name or
    description (case-insensitive, % and _ wildcards), exact category, and
    inclusive bounds on the catalog price."""
    rows = product_catalog(m) if catalog is None else catalog
    if available_only:
        rows = rows.where(F.col("available"))
    text = (q or "").strip()
    if text:
        rows = rows.where(
            contains("name", text)
            | contains("description", text)
        )
    if category:
        rows = rows.where(F.col("category") == category)
    lo, hi = _bound(min_price), _bound(max_price)
    if lo is not None:
        rows = rows.where(F.col("price") >= F.lit(lo).cast("decimal(38,10)"))
    if hi is not None:
        rows = rows.where(F.col("price") <= F.lit(hi).cast("decimal(38,10)"))
    return rows


# Rating buckets: 1-4 mean [v, v+1), 5 means exactly 5, no_reviews means none.
RATING_BUCKETS = ("1", "2", "3", "4", "5", "no_reviews")


def filter_by_rating(rows: DataFrame, stats: DataFrame, buckets: Iterable[str]) -> DataFrame:
    """Rows whose mean rating falls in any bucket; with no valid bucket, no filter.

    ``stats`` is product_rating_stats; ``rows`` gains avg_rating.
    """
    chosen = [b for b in (str(x).strip() for x in buckets) if b in RATING_BUCKETS]
    rated = rows.join(
        stats.select(F.col("product_id").alias("id"), "avg_rating", "review_count"), "id", "left"
    )
    if not chosen:
        return rated.drop("review_count")
    avg = F.col("avg_rating")
    tests = []
    for b in chosen:
        if b == "no_reviews":
            tests.append(F.coalesce(F.col("review_count"), F.lit(0)) == 0)
        elif b == "5":
            tests.append(avg == 5.0)
        else:
            v = float(b)
            tests.append((avg >= v) & (avg < v + 1))
    cond = tests[0]
    for t in tests[1:]:
        cond = cond | t
    return rated.where(F.coalesce(cond, F.lit(False))).drop("review_count")


SORTS = {
    "price": "price",
    "name": "name",
    "id": "id",
    "rating": "rating",
    "sales": "total_sold",
    "total_sold": "total_sold",
}


def browse_products(
    m: Marketplace,
    q: str | None = None,
    category: str | None = None,
    min_price=None,
    max_price=None,
    ratings: Iterable[str] = (),
    sort: str = "price",
    direction: str = "asc",
    page: int = 1,
    per_page: int = 50,
) -> DataFrame:
    """One page of a filtered, sorted catalog browse, with avg_rating and position."""
    per_page = clamp_page_size(per_page)
    page = max(1, int(page))
    matches = browse_matches(m, q, category, min_price, max_price, ratings)
    key = SORTS.get(sort, "price")
    descending = str(direction).lower() == "desc"
    if key == "name":
        sort_col = F.lower(F.col("name"))
    elif key == "rating":
        sort_col = F.coalesce(F.col("avg_rating"), F.lit(0.0))
    else:
        sort_col = F.col(key)
    primary = sort_col.desc_nulls_first() if descending else sort_col.asc_nulls_last()
    first, last = (page - 1) * per_page + 1, page * per_page
    ranked = top_k(matches, [], [primary, F.col("id").asc()], last)
    return ranked.where(F.col("position") >= first).select(*CATALOG_COLUMNS, "avg_rating", "position")


def browse_matches(m, q=None, category=None, min_price=None, max_price=None, ratings=()) -> DataFrame:
    rows = search_products(m, q, category, min_price, max_price)
    return filter_by_rating(rows, product_rating_stats(m), ratings)


def clamp_page_size(per_page) -> int:
    try:
        n = int(per_page)
    except (TypeError, ValueError):
        n = 50
    return min(1000, max(1, n))


def browse_count(m: Marketplace, per_page: int = 50, **filters) -> DataFrame:
    """total matches and total_pages = max(1, ceil(total / clamped page size))."""
    size = clamp_page_size(per_page)
    total = browse_matches(m, **filters).agg(F.count(F.lit(1)).cast("long").alias("total"))
    return total.select(
        "total",
        F.greatest(F.ceil(F.col("total") / F.lit(size)), F.lit(1)).cast("int").alias("total_pages"),
    )


def top_priced_products(m: Marketplace, k: int = 10) -> DataFrame:
    """The k highest catalog prices, unavailable products included."""
    try:
        k = int(k)
    except (TypeError, ValueError):
        k = 10
    k = k if k > 0 else 10
    priced = m.products.select("id", "name", "available").join(
        effective_price(m).withColumnRenamed("product_id", "id"), "id"
    )
    return top_k(priced, [], [F.col("price").desc(), F.col("id").asc()], k).select(
        "id", "name", "price", "available", F.col("position").cast("int")
    )


def price_ceiling(m: Marketplace) -> DataFrame:
    """max_price: greater of the top list price and the top offer price; 0.00 when empty."""
    top_list = m.products.agg(F.max("price").alias("a"))
    top_offer = m.inventory.agg(F.max("seller_price").alias("b"))
    # Two one-row aggregates.
    return top_list.crossJoin(top_offer).select(
        F.coalesce(F.greatest("a", "b"), F.lit(0)).cast(MONEY).alias("max_price")
    )


def category_names(m: Marketplace) -> DataFrame:
    """Non-empty category names as stored, numbered in binary order, ties by id."""
    named = m.categories.where(F.col("name").isNotNull() & (F.col("name") != ""))
    return number_rows(named, [], [F.col("name").asc(), F.col("id").asc()]).select(
        "name", F.col("position").cast("int")
    )


def featured_products(m: Marketplace, n: int = 5) -> DataFrame:
    """The n lowest-id available products with their catalog price."""
    chosen = m.products.where(F.col("available")).orderBy("id").limit(n)
    price = effective_price(m, chosen)
    return chosen.select("id", "name").join(
        price.select(F.col("product_id").alias("id"), F.col("price").alias("display_price")), "id"
    )


def product_offers(m: Marketplace, order: str = "seller") -> DataFrame:
    """Every offer of a known seller, numbered per product.

    ``order`` 'seller' numbers by seller id; 'price' by the offer's own price
    (offers without one last), then seller id.
    """
    sellers = m.accounts.select(F.col("id").alias("seller_id"), "firstname", "lastname")
    lists = m.products.select(F.col("id").alias("product_id"), F.col("price").alias("_list"))
    offers = (
        m.inventory.join(sellers, "seller_id")
        .join(lists, "product_id", "left")
        .withColumn("display_price", F.coalesce("seller_price", "_list").cast(MONEY))
    )
    by_price = [F.col("seller_price").asc_nulls_last(), F.col("seller_id").asc()]
    ranking = by_price if order == "price" else [F.col("seller_id").asc()]
    return number_rows(offers, ["product_id"], ranking, bounded_by=m.inventory).select(
        "product_id",
        "seller_id",
        "quantity",
        "seller_price",
        "display_price",
        "firstname",
        "lastname",
        F.col("position").cast("int"),
    )


def default_seller(m: Marketplace) -> DataFrame:
    """product_id, seller_id: the lowest seller id holding stock, whatever the price."""
    return (
        m.inventory.where(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.min("seller_id").alias("seller_id"))
    )
