"""Settle competing checkout requests exactly in ``seq`` order, in parallel.

A request's fate depends only on earlier ones: on the stock they took, on the
money they brought its buyer and on whether they emptied the cart.  So the
order is not replayed request by request.  Starting from a guess of which
requests are accepted, every request is judged on what the earlier accepted
ones would leave; the verdicts are the next guess.  After k steps at least the
first k requests are right, in practice nearly all are after a few, and a
guess that confirms itself is the result of the serial order.

Stock that covers all carts that ask for it needs no order at all: such lines
take their own seller's offer.  Only the products where some offer may run out
are gone through in order, each product on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.money import coupon_discount, floored_total, line_value, wide
from marketspark.functions.running import Parts, running_sum
from marketspark.schema import MONEY, TABLES
from marketspark.sources.scratch import Scratch
from marketspark.sources.tables import Marketplace

PICK = "seq long, line_id long, product_id long, seller_id long, quantity int, cents long"


class Offers:
    """The offers of one product by seller id, as a tree of greatest stocks."""

    def __init__(self, offers: list[tuple[int, int, int]]):
        self.sellers, stocks, self.cents = zip(*sorted(offers, key=lambda o: o[0])) if offers else ((), (), ())
        self.place = {seller: i for i, seller in enumerate(self.sellers)}
        self.width = 1 << max(len(stocks) - 1, 0).bit_length()
        self.most = [float("-inf")] * (2 * self.width)
        self.most[self.width : self.width + len(stocks)] = stocks
        for node in range(self.width - 1, 0, -1):
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])

    def covering(self, own: int, quantity: int) -> int | None:
        """The place of the own seller's offer if it covers the quantity, else of the first that does."""
        place = self.place.get(own)
        if place is not None and self.most[self.width + place] >= quantity:
            return place
        if self.most[1] < quantity:
            return None
        node = 1
        while node < self.width:
            node *= 2
            node += self.most[node] < quantity
        return node - self.width

    def take(self, place: int, quantity: int) -> None:
        node = place + self.width
        self.most[node] -= quantity
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])


def _allot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose an offer for each line; rows come by product, its offers first, then lines by seq and id.

    What a request takes is given back unless it counts as accepted and all its lines find an offer.
    """
    product = request = offers = None
    listed: list[tuple[int, int, int]] = []
    taken: list[tuple[int, int]] = []
    kept = True
    for batch in batches:
        out: list[tuple] = []
        for of, seq, line, seller, quantity, cents, accepted in zip(*(c.to_pylist() for c in batch.columns)):
            if of != product:
                product, request, offers, listed, taken = of, None, None, [], []
            if seq is None:
                listed.append((seller, quantity, cents))
                continue
            if offers is None:
                offers = Offers(listed)
            if seq != request:
                if not kept:
                    for place, n in taken:
                        offers.take(place, -n)
                request, taken, kept = seq, [], accepted
            place = offers.covering(seller, quantity)
            if place is None:
                kept = False
                out.append((seq, line, of, None, quantity, None))
                continue
            offers.take(place, quantity)
            taken.append((place, quantity))
            price = offers.cents[place]
            out.append((seq, line, of, offers.sellers[place], quantity, cents if price is None else price))
        if out:
            names = [f.split(" ")[0] for f in PICK.split(", ")]
            types = [pa.int32() if n == "quantity" else pa.int64() for n in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


@dataclass
class Settlement:
    """Outcomes of all requests and the tables they leave; new orders and lines are apart from the old ones."""

    outcomes: DataFrame
    orders: DataFrame
    lines: DataFrame
    inventory: DataFrame
    accounts: DataFrame
    cart_items: DataFrame

    def state(self, m: Marketplace) -> Marketplace:
        return m.with_tables(
            order_headers=m.order_headers.select(*self.orders.columns).unionByName(self.orders),
            order_lines=m.order_lines.select(*self.lines.columns).unionByName(self.lines),
            inventory=self.inventory,
            accounts=self.accounts,
            cart_items=self.cart_items,
        )


def _cents(price: str):
    return (F.col(price) * 100).cast("long")


def settle_checkouts(m: Marketplace, requests: DataFrame, scratch: Scratch | None = None) -> Settlement:
    """Decide every request on the stock, balances and carts that the earlier ones left.

    A request takes the buyer's whole cart or nothing.  It is rejected as 'empty_cart',
    'insufficient_balance' (for the cart at its chosen sellers' prices), 'insufficient_stock' or
    'insufficient_balance_after_select' (for the prices of the offers that cover it).  An accepted one
    debits the buyer, credits each seller the undiscounted value and removes all lines of the cart.
    """
    scratch = scratch or Scratch(m.spark, "checkout")
    requests = scratch.keep(requests.select("seq", "uid", "coupon", "ts").dropDuplicates(["seq"]), "requests")
    carts = m.cart_items.select("uid", F.col("id").alias("line_id"), F.col("pid").alias("product_id"), "seller_id", "quantity")
    products = m.products.select(F.col("id").alias("product_id"), F.col("price").alias("list_price"))
    stock = m.inventory.select("product_id", "seller_id", F.col("quantity").alias("stock"), "seller_price")
    asked = requests.select("seq", "uid").join(carts, "uid").join(products, "product_id")
    asked = asked.join(stock, ["product_id", "seller_id"], "left").withColumn("price", F.coalesce("seller_price", "list_price"))
    asked = scratch.keep(asked, "asked")
    estimates = asked.groupBy("seq").agg(wide(F.sum(line_value())).alias("estimate"))
    accounts = m.accounts.select(F.col("id").alias("uid"), wide(F.coalesce("balance", F.lit(0))).alias("opening"))
    buyers = scratch.keep(requests.join(estimates, "seq", "left").join(accounts, "uid", "left"), "buyers")
    parts = Parts.of(requests, "seq", asked.count())

    wanted = asked.groupBy("product_id", "seller_id").agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("wanted"), F.first("stock").alias("stock")
    )
    scarce = wanted.where("stock IS NULL OR stock < 0 OR wanted > stock").select("product_id").distinct()
    scarce = scratch.keep(scarce, "scarce")
    ample = asked.join(scarce, "product_id", "left_anti")
    ample = ample.select("seq", "line_id", "product_id", "seller_id", "quantity", _cents("price").alias("cents"))
    ample = scratch.keep(ample, "ample")
    rows = ["product_id", "seq", "line_id", "seller_id", "quantity", "cents", "accepted"]
    nothing = F.lit(None).cast("long")
    offers = stock.join(scarce, "product_id", "left_semi").select(
        "product_id", nothing.alias("seq"), nothing.alias("line_id"), "seller_id",
        F.col("stock").alias("quantity"), _cents("seller_price").alias("cents"), F.lit(True).alias("accepted"),
    )
    offers = scratch.keep(offers, "offers")
    contested = asked.join(scarce, "product_id", "left_semi").withColumn("cents", _cents("list_price"))
    contested = scratch.keep(contested.select(*[c for c in rows if c != "accepted"]), "contested")
    width = int(m.spark.conf.get("spark.sql.shuffle.partitions"))

    def allot(accepted: DataFrame) -> DataFrame:
        known = accepted.select("seq", F.lit(True).alias("accepted"))
        marked = contested.join(known, "seq", "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))
        sorted_ = offers.unionByName(marked.select(*rows)).repartition(width, "product_id")
        sorted_ = sorted_.sortWithinPartitions("product_id", F.col("seq").asc_nulls_first(), "line_id")
        return ample.unionByName(sorted_.mapInArrow(_allot, PICK))

    value = wide((F.col("cents") * F.col("quantity")).cast("decimal(36,0)") / 100)

    def judge(picks: DataFrame, accepted: DataFrame) -> DataFrame:
        sums = picks.groupBy("seq").agg(
            wide(F.sum(value)).alias("subtotal"), F.max(F.col("seller_id").isNull()).alias("short")
        )
        # What each buyer has earned as a seller before a request.
        credits = picks.join(accepted.select("seq"), "seq", "left_semi").select(F.col("seller_id").alias("uid"), "seq", value.alias("earned"))
        credits = credits.join(requests.select("uid").distinct(), "uid", "left_semi")
        events = credits.unionByName(requests.select("uid", "seq", wide(F.lit(0)).alias("earned")))
        events = events.groupBy("uid", "seq").agg(F.sum("earned").alias("earned"))
        before = running_sum(events, ["uid"], "seq", "earned", "so_far", parts)
        before = before.select("uid", "seq", (F.col("so_far") - F.col("earned")).alias("before"))
        judged = buyers.join(sums, "seq", "left").join(before, ["uid", "seq"], "left")
        # Money paid to a missing account is lost, as there is nobody to spend it.
        balance = F.when(F.col("opening").isNull(), wide(F.lit(0))).otherwise(F.col("opening") + F.col("before"))
        judged = judged.withColumn("total", floored_total("subtotal", coupon_discount("subtotal", "coupon")))
        reason = (
            F.when(F.col("estimate").isNull(), "empty_cart")
            .when(balance < F.col("estimate"), "insufficient_balance")
            .when(F.col("short"), "insufficient_stock")
            .when(balance < F.col("total"), "insufficient_balance_after_select")
        )
        judged = judged.select("seq", "uid", "ts", "total", reason.alias("reason"))
        first = judged.where("reason IS NULL").groupBy("uid").agg(F.min("seq").alias("first"))
        judged = judged.join(first, "uid", "left")
        emptied = F.when(F.col("seq") > F.col("first"), "empty_cart").otherwise(F.col("reason"))
        return judged.withColumn("reason", emptied).drop("first")

    guess = buyers.where(F.coalesce("opening", wide(F.lit(0))) >= F.col("estimate"))
    accepted = guess.groupBy("uid").agg(F.min("seq").alias("seq")).select("seq")
    while True:
        picks = scratch.keep(allot(accepted), "picks")
        judged = scratch.keep(judge(picks, accepted), "judged")
        now = judged.where("reason IS NULL").select("seq")
        differing = now.exceptAll(accepted).unionByName(accepted.exceptAll(now))
        settled = differing.isEmpty()
        accepted = now
        if settled:
            break
    return _book(m, requests, judged, picks.join(accepted, "seq", "left_semi"), value, parts, scratch)


def _book(m, requests, judged, taken, value, parts, scratch) -> Settlement:
    """Turn the verdicts and the offers taken into new tables and detailed outcomes."""
    money = wide(F.lit(0))
    top = m.order_headers.agg(F.max("id")).first()[0]
    order_id = (F.col("seq") + ((-1 if top is None else top) + 1 - parts.low)).cast("long")
    made = judged.where("reason IS NULL").select("seq", "uid", "ts", "total", order_id.alias("order_id"))
    orders = made.select(
        F.col("order_id").alias("id"), F.col("uid").alias("user_id"), F.col("ts").alias("order_date"),
        F.lit("pending").alias("status"), F.col("total").cast(MONEY).alias("total_amount"),
    )
    top = m.order_lines.agg(F.max("id")).first()[0]
    low = taken.agg(F.min("line_id")).first()[0] or 0
    price = (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY)
    lines = taken.join(made.select("seq", "order_id"), "seq").select(
        (F.col("line_id") + ((-1 if top is None else top) + 1 - low)).cast("long").alias("id"),
        "order_id", "product_id", "seller_id", "quantity", price.alias("price"),
        F.lit("pending").alias("fulfillment_status"), F.lit(None).cast("timestamp_ntz").alias("fulfilled_date"),
    )

    used = scratch.keep(taken.groupBy("seller_id", "product_id", "seq").agg(F.sum("quantity").alias("used")), "used")
    used_up = used.groupBy("seller_id", "product_id").agg(F.sum("used").alias("used"))
    inventory = m.inventory.join(used_up, ["seller_id", "product_id"], "left")
    inventory = inventory.withColumn("quantity", (F.col("quantity") - F.coalesce("used", F.lit(0))).cast("int"))
    left = running_sum(used, ["seller_id", "product_id"], "seq", "used", "so_far", parts)
    left = left.join(m.inventory.select("seller_id", "product_id", "quantity"), ["seller_id", "product_id"])
    left = left.select("seller_id", "product_id", "seq", (F.col("quantity") - F.col("so_far")).cast("int").alias("stock_left"))

    debits = made.select(F.col("uid").alias("id"), "seq", (-F.col("total")).alias("delta"))
    credits = taken.select(F.col("seller_id").alias("id"), "seq", value.alias("delta"))
    moves = debits.unionByName(credits).groupBy("id", "seq").agg(wide(F.sum("delta")).alias("delta"))
    moves = scratch.keep(moves, "moves")
    moved = moves.groupBy("id").agg(wide(F.sum("delta")).alias("delta"))
    accounts = m.accounts.join(moved, "id", "left").withColumn(
        "balance", F.when(F.col("delta").isNull(), F.col("balance")).otherwise((F.coalesce("balance", money) + F.col("delta")).cast(MONEY))
    )
    asked = requests.select(F.col("uid").alias("id"), "seq", money.alias("delta"))
    seen = moves.unionByName(asked).groupBy("id", "seq").agg(F.sum("delta").alias("delta"))
    seen = running_sum(seen, ["id"], "seq", "delta", "so_far", parts)
    seen = seen.join(m.accounts.select("id", "balance"), "id")
    seen = scratch.keep(seen.select("id", "seq", wide(F.coalesce("balance", money) + F.col("so_far")).alias("balance")), "balances")

    told = taken.join(left, ["seller_id", "product_id", "seq"]).join(
        seen.select(F.col("id").alias("seller_id"), "seq", F.col("balance").alias("seller_balance")), ["seller_id", "seq"], "left"
    )
    line = F.struct("line_id", "product_id", "seller_id", "quantity", price.alias("price"), "stock_left", "seller_balance")
    told = told.groupBy("seq").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    outcomes = judged.join(seen.withColumnRenamed("id", "uid"), ["uid", "seq"], "left").join(told, "seq", "left").select(
        "seq",
        "uid",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        "reason",
        F.when(F.col("reason").isNull(), order_id).alias("order_id"),
        F.when(F.col("reason").isNull(), F.col("total")).alias("total"),
        F.coalesce("balance", money).alias("balance"),
        "lines",
    )
    emptied = made.select("uid").distinct()
    return Settlement(
        outcomes,
        orders,
        lines,
        inventory.select(*TABLES["inventory"].columns),
        accounts.select(*TABLES["accounts"].columns),
        m.cart_items.join(emptied, "uid", "left_anti").select(*TABLES["cart_items"].columns),
    )
