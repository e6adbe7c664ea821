"""Apply requests of all kinds to the rows they name, strictly in seq order.

A cart line may be added, changed, removed and added again within one batch, so what a request does
depends on every earlier one for the same row.  The work is split so that only this part is ordered:

1. ``judge`` tests all that no other request can change: values, known accounts, products and lines,
   ownership and past purchases.  Ids given to new rows are in no request, so these stay as they are.
2. Names and emails are claimed over time.  The first request that passes its other tests gets a free
   one; what a row ever held stays taken for all others, and a refused request claims nothing.  So each
   claim follows from the holders before the batch and the first claimant.
3. Each table brings its rows and their requests together in order, and a small function carries the
   rows of one key from request to request.  Keys stream through a task one after another; only the
   current key's rows are held.
4. A cart request without a seller takes the lowest one with stock at that moment, which the offers'
   own replay tells.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import blank_to_null, is_blank, parse_int, parse_money, strip
from marketspark.operators.changes.accounts import EMAIL_SHAPE, MOST_MONEY
from marketspark.operators.changes.common import MOST, first_failure
from marketspark.operators.reviews import review_eligibility
from marketspark.plans.parallel import run_all
from marketspark.schema import MONEY, STATE_TABLES, TABLES
from marketspark.sources.scratch import Scratch
from marketspark.sources.tables import Marketplace

# Why a request is refused, in the order in which the kinds are tested.
INVALID, MISSING, REFUSED, TAKEN = "invalid", "missing", "refused", "taken"
IGNORED = "ignored"  # not refused, but there is nothing for it to change


def _add(rows: list[dict], quantity: int) -> str | None:
    """Add to the quantity of all rows, or of none if one would overflow."""
    if any((row["quantity"] or 0) + quantity > MOST for row in rows):
        return REFUSED
    for row in rows:
        row["quantity"] = (row["quantity"] or 0) + quantity
    return None


def change_cart(rows: list[dict], ask: dict) -> str | None:
    if ask["op"] == "cart_add" and rows:
        return _add(rows, ask["quantity"])
    if ask["op"] == "cart_add":
        rows.append({"quantity": ask["quantity"], "saved": False, "time_added": ask["ts"]})
        return None
    if not rows or ask["mode"] not in ("quantity", "saved"):
        return IGNORED
    for row in rows:
        row[ask["mode"]] = ask[ask["mode"]]
    return None


def change_offer(rows: list[dict], ask: dict) -> str | None:
    given = {"quantity": ask["quantity"], "seller_price": ask["price"]}
    if ask["op"] == "listing_add" and rows:
        return TAKEN
    if ask["op"] == "listing_update":
        for row in rows:
            row.update(given)
        return None if rows else IGNORED
    if not rows:
        rows.append(given)
        return None
    failed = _add(rows, ask["quantity"])
    for row in rows if not failed and ask["price"] is not None else ():
        row["seller_price"] = ask["price"]
    return failed


def change_wish(rows: list[dict], ask: dict) -> None:
    if not rows:
        rows.append({})
    for row in rows:
        row["time_added"] = ask["ts"]


def change_product_review(rows: list[dict], ask: dict) -> str | None:
    if ask["op"] == "review_product_new" and rows:
        return TAKEN
    rows[:] = [{"rating": ask["rating"], "comment": ask["comment"], "date_reviewed": ask["ts"]}]
    return None


def change_seller_review(rows: list[dict], ask: dict) -> str | None:
    if ask["mode"] == "insert" and rows:
        return TAKEN
    if ask["mode"] == "update" and not rows:
        return MISSING
    if not rows:
        rows.append({"id": ask["new_id"]})
    first = min(rows, key=lambda row: row["id"])
    first.update(rating=ask["rating"], comment=ask["comment"], date_reviewed=ask["ts"])
    return None


def change_account(rows: list[dict], ask: dict) -> str | None:
    if ask["op"] == "profile_update":
        for row in rows:
            row.update({c: ask[c] for c in ("email", "firstname", "lastname", "address")})
        return None
    for row in rows:
        balance = (row["balance"] or Decimal(0)) + (ask["price"] if ask["mode"] == "deposit" else -ask["price"])
        if balance > MOST_MONEY or (ask["mode"] == "withdraw" and balance < 0):
            return REFUSED
        row["balance"] = balance
    return None


def change_product(rows: list[dict], ask: dict) -> None:
    for row in rows:
        row.update({c: ask[c] for c in ("name", "description", "image_url", "price", "category_id")})


def change_line(rows: list[dict], ask: dict) -> None:
    for row in rows:
        row.update(fulfillment_status="fulfilled", fulfilled_date=ask["ts"])


@dataclass(frozen=True)
class Keyed:
    """A table whose requests name rows by a key, here with the request columns that hold it."""

    key: dict[str, str]
    id: str | None
    ops: tuple[str, ...]
    change: Callable[[list[dict], dict], str | None]
    creates: str | None = None  # the kind of request that makes a row which no other request can name


KEYED = {
    "inventory": Keyed(
        {"seller_id": "actor_id", "product_id": "product_id"}, None,
        ("listing_add", "listing_update", "restock", "listing_remove"), change_offer,
    ),
    "cart_items": Keyed(
        {"uid": "actor_id", "pid": "product_id", "seller_id": "seller_id"}, "id",
        ("cart_add", "cart_update", "cart_remove"), change_cart,
    ),
    "wishes": Keyed({"uid": "actor_id", "pid": "product_id"}, "id", ("wish_add", "wish_remove"), change_wish),
    "product_reviews": Keyed(
        {"product_id": "product_id", "user_id": "actor_id"}, "review_id",
        ("review_product", "review_product_new", "review_product_delete"), change_product_review,
    ),
    "seller_reviews": Keyed(
        {"seller_id": "seller_id", "user_id": "actor_id"}, "id", ("review_seller", "review_seller_delete"), change_seller_review
    ),
    "accounts": Keyed({"id": "actor_id"}, None, ("profile_update", "balance"), change_account, "register"),
    "products": Keyed({"id": "product_id"}, None, ("product_edit",), change_product, "product_create"),
    "order_lines": Keyed({"id": "target_id"}, None, ("fulfill",), change_line),
}
OPS = {table: keyed.ops + ((keyed.creates,) if keyed.creates else ()) for table, keyed in KEYED.items()}


def _known(asks: DataFrame, column: str, table: DataFrame, told: dict[str, Column]) -> DataFrame:
    """Add what `table` tells of the row whose id is in `column`; only the rows asked for leave the table.

    Most kinds of request leave some id out.  Those without one go by `seq`, as one task would get them all otherwise.
    """
    ids = table.columns[0]
    asked = asks.select(F.col(column).alias(ids)).dropna().distinct()
    found = table.join(asked, ids, "left_semi").dropDuplicates([ids])
    found = found.select(F.col(ids).alias(column), F.col(ids).alias("_apart"), *[c.alias(name) for name, c in told.items()])
    return asks.withColumn("_apart", F.coalesce(column, "seq")).join(found, [column, "_apart"], "left").drop("_apart")


def judge(m: Marketplace, batch: DataFrame) -> DataFrame:
    """All requests with cleaned values, a `new_id` each and the reason to refuse them whatever happens before."""
    text = {c: strip(c).alias(c) for c in ("name", "email", "firstname", "lastname")}
    optional = {c: blank_to_null(c).alias(c) for c in ("description", "image_url", "category", "address")}
    number = parse_int("value")
    quantity = (
        F.when(F.col("op").startswith("cart"), F.greatest(F.coalesce(number, F.lit(1)), F.lit(1)))
        .when((F.col("op") == "listing_add") & F.col("value").isNull(), 0)
        .otherwise(number)
    )
    comment = F.when(~is_blank("comment"), F.col("comment"))
    given = ["seq", "op", "ts", "mode", "rating", "actor_id", "product_id", "seller_id", "target_id", "password_hash"]
    r = batch.select(
        *given, *text.values(), *optional.values(), quantity.cast("int").alias("quantity"), comment.alias("comment"),
        parse_money("amount").alias("price"), F.col("amount").isNotNull().alias("priced"),
        F.coalesce(strip("amount").try_cast("decimal(38,10)") > 0, F.lit(False)).alias("positive"),
        F.coalesce(~F.col("value").isin("false", ""), F.lit(True)).alias("saved"),
        is_blank("comment").alias("silent"), is_blank("password_hash").alias("open"),
    )
    r = _known(r, "actor_id", m.accounts.select("id"), {"actor": F.lit(True)})
    r = _known(r, "seller_id", m.accounts.select("id"), {"seller": F.lit(True)})
    sold = {"product": F.lit(True), "available": F.col("available"), "creator": F.col("creator_id")}
    r = _known(r, "product_id", m.products.select("id", "available", "creator_id"), sold)
    r = _known(r, "target_id", m.order_lines.select("id", "seller_id"), {"line_seller": F.col("seller_id")})
    categories = m.categories.groupBy(F.col("name").alias("category")).agg(F.min("id").alias("category_id"))
    r = r.join(categories, "category", "left")
    pairs = r.where("op = 'review_seller'").select("seller_id", F.col("actor_id").alias("user_id")).dropna().distinct()
    eligible = review_eligibility(m, pairs).where("can_review")
    eligible = eligible.select("seller_id", F.col("user_id").alias("actor_id"), F.lit(True).alias("bought"))
    r = r.join(eligible, ["seller_id", "actor_id"], "left")

    unpriced = "(price IS NULL OR price < 0)"
    invalid = f"""CASE
        WHEN op IN ('cart_add', 'cart_update', 'wish_add', 'fulfill') OR op IN ({_listed(REMOVALS)}) THEN false
        WHEN op = 'restock' THEN quantity IS NULL OR quantity <= 0 OR priced AND {unpriced}
        WHEN op IN ('listing_add', 'listing_update') THEN quantity IS NULL OR quantity < 0 OR priced AND {unpriced}
        WHEN op IN ('product_create', 'product_edit') THEN coalesce(name, '') = '' OR {unpriced}
        WHEN op IN ('review_product', 'review_product_new') THEN coalesce(rating NOT BETWEEN 1 AND 5, true) OR silent
        WHEN op = 'review_seller' THEN
            coalesce(rating NOT BETWEEN 1 AND 5, true) OR coalesce(mode NOT IN ('upsert', 'insert', 'update'), true)
        WHEN op = 'register' THEN coalesce(firstname, '') = '' OR coalesce(lastname, '') = '' OR open
            OR coalesce(NOT email RLIKE r'{EMAIL_SHAPE}', true)
        WHEN op = 'profile_update' THEN coalesce(email, '') = '' OR coalesce(firstname, '') = '' OR coalesce(lastname, '') = ''
        WHEN op = 'balance' THEN NOT positive OR price IS NULL OR coalesce(mode NOT IN ('deposit', 'withdraw'), true)
        ELSE true END"""
    missing = """CASE
        WHEN op = 'cart_add' THEN actor IS NULL OR product IS NULL OR seller_id IS NOT NULL AND seller IS NULL
        WHEN op IN ('restock', 'listing_add', 'review_product', 'review_product_new', 'wish_add')
            THEN actor IS NULL OR product IS NULL
        WHEN op = 'product_edit' THEN product IS NULL
        WHEN op = 'fulfill' THEN line_seller IS NULL
        WHEN op IN ('profile_update', 'balance') THEN actor IS NULL END"""
    refused = """CASE
        WHEN op = 'listing_add' THEN NOT coalesce(available, false)
        WHEN op = 'product_edit' THEN creator IS NOT NULL AND NOT creator <=> actor_id
        WHEN op = 'fulfill' THEN NOT line_seller <=> actor_id
        WHEN op = 'review_seller' THEN mode <> 'update' AND bought IS NULL END"""
    reason = first_failure((F.expr(invalid), INVALID), (F.expr(missing), MISSING), (F.expr(refused), REFUSED))
    r = r.withColumn("reason", reason).drop(
        "priced", "positive", "silent", "open", "actor", "seller", "product", "available", "creator", "line_seller", "category", "bought"
    )
    low = batch.agg(F.min("seq")).first()[0] or 0
    return r.withColumn("new_id", (F.col("seq") + (_highest_id(m, batch) + 1 - low)).cast("long"))


REMOVALS = ("cart_remove", "listing_remove", "wish_remove", "review_product_delete", "review_seller_delete")


def _listed(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _highest_id(m: Marketplace, batch: DataFrame) -> int:
    """The highest id that any table or request mentions, whether or not it has a row."""

    def highest(df: DataFrame) -> int:
        ids = [c for c, kind in df.dtypes if kind == "bigint" and c != "seq"]
        return df.agg(F.greatest(*[F.coalesce(F.max(c), F.lit(-1)) for c in ids], F.lit(-1))).first()[0]

    return max(run_all([lambda df=df: highest(df) for df in [*(m.table(t.name) for t in STATE_TABLES), batch]]))


def _claimed(asks: DataFrame, table: DataFrame, text: str, row: str, ops: tuple[str, str]) -> DataFrame:
    """(seq) of the valid requests whose name or email another row held first, before the batch or within it."""
    created = F.when(F.col("op") == ops[0], F.col("new_id")).otherwise(F.col(row))
    wanted = asks.where(F.col("op").isin(*ops) & F.col("reason").isNull()).select("seq", text, created.alias("row"))
    holders = table.select("id", text).join(wanted.select(text).distinct(), text, "left_semi")
    holders = holders.groupBy(text).agg(F.min("id").alias("low"), F.max("id").alias("high"))
    first = wanted.groupBy(text).agg(F.min_by("row", "seq").alias("first"))
    told = wanted.join(first, text).join(holders, text, "left")
    return told.where("coalesce(low, first) <> row OR coalesce(high, first) <> row").select("seq")


def _remove(rows: list[dict], ask: dict) -> int:
    """Remove the rows of the key, or the one that the request names; how many there were."""
    kept = [row for row in rows if ask["op"] == "wish_remove" and row["id"] != ask["target_id"]]
    removed = len(rows) - len(kept)
    rows[:] = kept
    return removed


def _replayed(events: Iterator[pa.RecordBatch], table: str, traced: bool) -> Iterator[pa.RecordBatch]:
    """(row, seq, reason, deleted): the rows left, and what became of each request.

    With `traced`, a request's row tells the state of its key right after it.
    """
    keyed = KEYED[table]
    key = list(keyed.key)
    current: tuple | None = None
    rows: list[dict] = []
    kind = None

    def told(left: list[dict], outcomes: list[tuple]) -> pa.RecordBatch:
        after, seq, reason, deleted = zip(*outcomes) if outcomes else ((), (), (), ())
        nothing = [None] * len(left)
        columns = [
            pa.array([*left, *after], kind),
            pa.array([*nothing, *seq], pa.int64()),
            pa.array([*nothing, *reason], pa.string()),
            pa.array([*nothing, *deleted], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["row", "seq", "reason", "deleted"])

    for batch in events:
        kind = batch.schema.field("row").type
        left, outcomes = [], []
        for event in batch.to_pylist():
            own = tuple(event[k] for k in key)
            if own != current:
                left += rows
                current, rows = own, []
            ask = event["ask"]
            if ask is None:
                rows.append(event["row"])
                continue
            reason, deleted = ask["reason"], None
            if ask["op"] in REMOVALS:
                deleted = _remove(rows, ask)
                reason = None if deleted else IGNORED
            elif reason is None:
                reason = keyed.change(rows, ask)
                for row in rows:
                    row.update(zip(key, own))
                    if keyed.id and row.get(keyed.id) is None:
                        row[keyed.id] = ask["new_id"]
            outcomes.append((dict(rows[0]) if traced and rows else None, event["seq"], reason, deleted))
        yield told(left, outcomes)
    if rows:
        yield told(rows, [])


def _replay(m: Marketplace, asks: DataFrame, table: str, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(new table, outcomes by seq) after the requests that name rows of `table`."""
    keyed, columns = KEYED[table], TABLES[table].columns
    key, rows = list(keyed.key), m.table(table).select(*columns)
    named = asks.where(F.col("op").isin(*keyed.ops))
    values = [c for c in asks.columns if c not in ("seq", "actor_id", "product_id", "seller_id", "password_hash")]
    asked = named.select(*[F.col(of).alias(k) for k, of in keyed.key.items()], "seq", F.struct(*values).alias("ask"))
    touched = asked.select(*key).distinct()
    held = rows.join(touched, key, "left_semi").select(*key, F.struct(*columns).alias("row"))
    if table == "order_lines":  # lines may be delivered twice
        held = held.dropDuplicates(key)
    events = held.unionByName(asked, allowMissingColumns=True).repartition(*key)
    events = events.sortWithinPartitions(*key, F.col("seq").asc_nulls_first())
    kind = held.schema["row"].dataType.simpleString()
    done = events.select(*key, "seq", "row", "ask").mapInArrow(
        lambda part: _replayed(part, table, table == "inventory"), f"row {kind}, seq long, reason string, deleted long"
    )
    done = scratch.keep(done, f"{table}-replayed")
    new = rows.join(touched, key, "left_anti").select(*columns).unionByName(done.where("seq IS NULL").select("row.*"))
    outcomes = done.where("seq IS NOT NULL")
    if keyed.creates:
        made = asks.where(F.col("op") == keyed.creates)
        new = new.unionByName(_created(made.where("reason IS NULL"), table))
        outcomes = outcomes.unionByName(made.select("seq", "reason"), allowMissingColumns=True)
    return new, outcomes


def _created(asks: DataFrame, table: str) -> DataFrame:
    """New accounts or products."""
    given = {"id": F.col("new_id"), "balance": F.lit(0).cast(MONEY), "password": F.col("password_hash"),
             "available": F.lit(True), "creator_id": F.col("actor_id")}
    return asks.select(*[given.get(c, F.col(c)).alias(c) for c in TABLES[table].columns])


def _first_in_stock(events: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(seq, default): the lowest seller with stock at each question (ask true), as offers come and go."""
    current, stocked, lowest = None, set(), []
    for batch in events:
        found = []
        for product, seq, seller, ask, stock in zip(*(c.to_pylist() for c in batch.columns)):
            if product != current:
                current, stocked, lowest = product, set(), []
            if ask:
                while lowest and lowest[0] not in stocked:
                    heapq.heappop(lowest)
                found.append((seq, lowest[0] if lowest else None))
            elif stock and seller not in stocked:
                stocked.add(seller)
                heapq.heappush(lowest, seller)
            elif not stock:
                stocked.discard(seller)
        seqs, sellers = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(seqs, pa.int64()), pa.array(sellers, pa.int64())], ["seq", "default"])


def _with_sellers(m: Marketplace, asks: DataFrame, history: DataFrame) -> DataFrame:
    """Give cart requests without a seller the default one of their moment; `history` is the offers' outcomes."""
    open_ = asks.where("op = 'cart_add' AND seller_id IS NULL AND reason IS NULL")
    products = open_.select("product_id").distinct()
    state = ["product_id", "seq", "seller_id", "ask", "stock"]
    stocked = (F.col("quantity") > 0).alias("stock")
    nothing, no = F.lit(None).cast("long").alias("seq"), F.lit(False).alias("ask")
    before = m.inventory.select("product_id", nothing, "seller_id", no, stocked)
    named = asks.select("seq", "product_id", F.col("actor_id").alias("seller_id"))
    after = history.select("seq", F.coalesce(F.col("row.quantity") > 0, F.lit(False)).alias("stock")).join(named, "seq")
    events = before.unionByName(after.withColumn("ask", F.lit(False))).join(products, "product_id", "left_semi")
    asked = open_.select("product_id", "seq", "seller_id", F.lit(True).alias("ask"), F.lit(False).alias("stock"))
    events = events.select(*state).unionByName(asked).repartition("product_id")
    events = events.sortWithinPartitions("product_id", F.col("seq").asc_nulls_first())
    found = events.mapInArrow(_first_in_stock, "seq long, default long")
    accounts = m.accounts.select(F.col("id").alias("default"))
    found = found.join(accounts, "default").select("seq", "default")
    lost = (F.col("op") == "cart_add") & F.col("reason").isNull() & F.coalesce("seller_id", "default").isNull()
    asks = asks.join(found, "seq", "left").withColumn("reason", F.when(lost, MISSING).otherwise(F.col("reason")))
    return asks.withColumn("seller_id", F.coalesce("seller_id", "default")).drop("default")


def replay(m: Marketplace, batch: DataFrame, scratch: Scratch) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """(new tables, outcomes, offer history) after all requests of `batch`, one row per seq.

    outcomes: seq, op, status, reason and, for removals, the number of rows deleted.  Tables that no
    request names are left out.  The history has the state of an offer (NULL: none) after each request.
    """
    asks = scratch.keep(judge(m, batch), "judged")
    # At most one row per kind of request.
    present = {r["op"] for r in batch.select("op").distinct().collect()}
    taken = _claimed(asks, m.accounts, "email", "actor_id", ("register", "profile_update")).union(
        _claimed(asks, m.products, "name", "product_id", ("product_create", "product_edit"))
    )
    asks = asks.join(taken.withColumn("taken", F.lit(TAKEN)), "seq", "left")
    asks = asks.withColumn("reason", F.coalesce("reason", "taken")).drop("taken")
    # A removal names a wish by its id; wishes made in this batch have ids that no request knows.
    wishes = m.wishes.select(F.col("id").alias("target_id"), F.col("uid").alias("actor_id"), F.col("pid").alias("wished"))
    wishes = wishes.join(asks.where("op = 'wish_remove'").select("target_id").distinct(), "target_id", "left_semi")
    asks = asks.join(wishes.dropDuplicates(["target_id"]), ["target_id", "actor_id"], "left")
    wished = F.when(F.col("op") == "wish_remove", F.col("wished")).otherwise(F.col("product_id"))
    asks = scratch.keep(asks.withColumn("product_id", wished).drop("wished"), "requests")

    tables: dict[str, DataFrame] = {}
    tables["inventory"], history = _replay(m, asks, "inventory", scratch)
    asks = scratch.keep(_with_sellers(m, asks, history), "requests-with-sellers")
    others = [t for t in KEYED if t != "inventory" and present & set(OPS[t])]
    outcomes = [history.select("seq", "reason", "deleted")]
    for table, (new, told) in zip(others, run_all([lambda t=t: _replay(m, asks, t, scratch) for t in others])):
        tables[table] = new
        outcomes.append(told.select("seq", "reason", "deleted"))
    if not present & set(OPS["inventory"]):
        del tables["inventory"]
    told = outcomes[0]
    for part in outcomes[1:]:
        told = told.unionByName(part)
    unknown = asks.where(~F.col("op").isin(*[op for ops in OPS.values() for op in ops]))
    told = told.unionByName(unknown.select("seq", "reason"), allowMissingColumns=True)
    status = F.when(F.col("reason").isNull(), "applied").when(F.col("reason") == IGNORED, IGNORED).otherwise("rejected")
    told = batch.select("seq", "op").join(told, "seq").select(
        "seq", "op", status.alias("status"), F.when(F.col("reason") != IGNORED, F.col("reason")).alias("reason"), "deleted"
    )
    named = asks.select("seq", F.col("actor_id").alias("seller_id"), "product_id")
    history = history.join(named, "seq").select("seller_id", "product_id", "seq", "row.quantity", "row.seller_price")
    return tables, told, history
