"""Brute-force reference for the change and checkout operators.

Plain Python over lists of dicts: requests are applied one at a time in seq
order, exactly as the rules read.  Only for small test inputs.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

CENT = Decimal("0.01")
_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
EMAIL = re.compile(r"[^\s@]+@[^\s@]+\.[^\s@]+")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def strip(s):
    return None if s is None else s.strip()


def parse_int(s):
    if s is None:
        return None
    t = s.strip()
    if not _INT.fullmatch(t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


def exact_number(s):
    if s is None:
        return None
    t = s.strip()
    if not _NUM.fullmatch(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def parse_money(s):
    d = exact_number(s)
    if d is None:
        return None
    q = d.quantize(CENT, rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal("1e10") else None


def blank(s) -> bool:
    return s is None or s.strip() == ""


def requests(reqs: list[dict], *ops: str) -> list[dict]:
    seen, out = set(), []
    for r in sorted(reqs, key=lambda r: r["seq"]):
        if r["op"] in ops and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def cart_adds(t, reqs):
    accounts = {a["id"] for a in t["accounts"]}
    products = {p["id"] for p in t["products"]}
    default = {}
    for i in t["inventory"]:
        if i["quantity"] > 0:
            default[i["product_id"]] = min(default.get(i["product_id"], i["seller_id"]), i["seller_id"])
    cart = {(c["uid"], c["pid"], c["seller_id"]): dict(c) for c in t["cart_items"]}
    rejects = []
    for r in requests(reqs, "cart_add"):
        n = parse_int(r["value"])
        qty = 1 if n is None else max(1, n)
        seller = r["seller_id"] if r["seller_id"] is not None else default.get(r["product_id"])
        if r["actor_id"] not in accounts or r["product_id"] not in products or seller is None or seller not in accounts:
            rejects.append(r["seq"])
            continue
        key = (r["actor_id"], r["product_id"], seller)
        if key in cart:
            cart[key]["quantity"] += qty
        else:
            cart[key] = {"id": None, "uid": key[0], "pid": key[1], "seller_id": seller, "quantity": qty,
                         "saved": False, "time_added": r["ts"]}
    return list(cart.values()), rejects


def cart_updates(t, reqs):
    cart = {(c["uid"], c["pid"], c["seller_id"]): dict(c) for c in t["cart_items"]}
    for r in requests(reqs, "cart_update"):
        key = (r["actor_id"], r["product_id"], r["seller_id"])
        if key not in cart:
            continue
        if r["mode"] == "quantity":
            n = parse_int(r["value"])
            cart[key]["quantity"] = 1 if n is None else max(1, n)
        elif r["mode"] == "saved":
            cart[key]["saved"] = r["value"] not in ("false", "")
    return list(cart.values())


def restocks(t, reqs):
    accounts = {a["id"] for a in t["accounts"]}
    products = {p["id"] for p in t["products"]}
    inv = {(i["seller_id"], i["product_id"]): dict(i) for i in t["inventory"]}
    rejects = []
    for r in requests(reqs, "restock"):
        qty = parse_int(r["value"])
        price = parse_money(r["amount"]) if r["amount"] is not None else None
        bad_price = r["amount"] is not None and (price is None or price < 0)
        if qty is None or qty <= 0 or bad_price or r["product_id"] not in products or r["actor_id"] not in accounts:
            rejects.append(r["seq"])
            continue
        key = (r["actor_id"], r["product_id"])
        row = inv.setdefault(key, {"seller_id": key[0], "product_id": key[1], "quantity": 0, "seller_price": None})
        row["quantity"] += qty
        if price is not None:
            row["seller_price"] = price
    return list(inv.values()), rejects


def new_listings(t, reqs):
    products = {p["id"]: p for p in t["products"]}
    inv = {(i["seller_id"], i["product_id"]): dict(i) for i in t["inventory"]}
    rejects = {}
    for r in requests(reqs, "listing_add"):
        qty = 0 if r["value"] is None else parse_int(r["value"])
        price = None if r["amount"] is None else parse_money(r["amount"])
        key = (r["actor_id"], r["product_id"])
        if qty is None or qty < 0 or (r["amount"] is not None and (price is None or price < 0)):
            rejects[r["seq"]] = "bad_value"
        elif r["product_id"] not in products:
            rejects[r["seq"]] = "unknown_product"
        elif products[r["product_id"]]["available"] is not True:
            rejects[r["seq"]] = "product_unavailable"
        elif key in inv:
            rejects[r["seq"]] = "offer_exists"
        elif r["actor_id"] is None:
            rejects[r["seq"]] = "missing_seller"
        else:
            inv[key] = {"seller_id": key[0], "product_id": key[1], "quantity": qty, "seller_price": price}
    return list(inv.values()), rejects


def listing_updates(t, reqs):
    inv = {(i["seller_id"], i["product_id"]): dict(i) for i in t["inventory"]}
    rejects = []
    for r in requests(reqs, "listing_update"):
        qty = parse_int(r["value"])
        price = None if r["amount"] is None else parse_money(r["amount"])
        if qty is None or qty < 0 or (r["amount"] is not None and (price is None or price < 0)):
            rejects.append(r["seq"])
            continue
        key = (r["actor_id"], r["product_id"])
        if key in inv:
            inv[key]["quantity"] = qty
            inv[key]["seller_price"] = price
    return list(inv.values()), rejects


def _clean_product(t, r):
    cats = {}
    for c in t["categories"]:
        cats[c["name"]] = min(cats.get(c["name"], c["id"]), c["id"])
    name = strip(r["name"])
    desc = strip(r["description"]) or None
    img = strip(r["image_url"]) or None
    cat = strip(r["category"])
    price = parse_money(r["amount"])
    return name, desc, img, price, cats.get(cat) if cat else None


def new_products(t, reqs):
    names = {p["name"] for p in t["products"]}
    rows = [dict(p) for p in t["products"]]
    rejects = []
    for r in requests(reqs, "product_create"):
        name, desc, img, price, cat = _clean_product(t, r)
        if not name or price is None or price < 0 or name in names:
            rejects.append(r["seq"])
            continue
        names.add(name)
        rows.append({"id": None, "name": name, "description": desc, "image_url": img, "price": price,
                     "available": True, "category_id": cat, "creator_id": r["actor_id"]})
    return rows, rejects


def product_edits(t, reqs):
    products = {p["id"]: dict(p) for p in t["products"]}
    start_holders = {}
    for p in t["products"]:
        start_holders.setdefault(p["name"], set()).add(p["id"])
    claimed = {}
    rejects = []
    for r in requests(reqs, "product_edit"):
        name, desc, img, price, cat = _clean_product(t, r)
        p = products.get(r["product_id"])
        if p is None or (p["creator_id"] is not None and p["creator_id"] != r["actor_id"]):
            rejects.append(r["seq"])
            continue
        if not name or price is None or price < 0:
            rejects.append(r["seq"])
            continue
        if start_holders.get(name, set()) - {p["id"]} or claimed.get(name, p["id"]) != p["id"]:
            rejects.append(r["seq"])
            continue
        claimed.setdefault(name, p["id"])
        p.update(name=name, description=desc, image_url=img, price=price, category_id=cat)
    return list(products.values()), rejects


def review_upserts(t, reqs):
    accounts = {a["id"] for a in t["accounts"]}
    products = {p["id"] for p in t["products"]}
    rows = [dict(r) for r in t["product_reviews"]]
    rejects = []
    for r in requests(reqs, "review_product"):
        rating = r["rating"]
        if rating is None or not 1 <= rating <= 5 or blank(r["comment"]) or r["product_id"] not in products \
                or r["actor_id"] not in accounts:
            rejects.append(r["seq"])
            continue
        rows = [x for x in rows if not (x["product_id"] == r["product_id"] and x["user_id"] == r["actor_id"])]
        rows.append({"review_id": None, "product_id": r["product_id"], "user_id": r["actor_id"], "rating": rating,
                     "comment": r["comment"], "date_reviewed": r["ts"]})
    return rows, rejects


def review_inserts(t, reqs):
    accounts = {a["id"] for a in t["accounts"]}
    products = {p["id"] for p in t["products"]}
    rows = [dict(r) for r in t["product_reviews"]]
    pairs = {(x["product_id"], x["user_id"]) for x in rows}
    rejects = []
    for r in requests(reqs, "review_product_new"):
        pair = (r["product_id"], r["actor_id"])
        rating = r["rating"]
        if None in pair or rating is None or r["comment"] is None or blank(r["comment"]) or not 1 <= rating <= 5 \
                or r["product_id"] not in products or r["actor_id"] not in accounts or pair in pairs:
            rejects.append(r["seq"])
            continue
        pairs.add(pair)
        rows.append({"review_id": None, "product_id": pair[0], "user_id": pair[1], "rating": rating,
                     "comment": r["comment"], "date_reviewed": r["ts"]})
    return rows, rejects


def eligible_pairs(t):
    users = {o["id"]: o["user_id"] for o in t["order_headers"]}
    return {(users[l["order_id"]], l["seller_id"]) for l in t["order_lines"]
            if l["order_id"] in users and users[l["order_id"]] != l["seller_id"]}


def seller_reviews(t, reqs):
    eligible = eligible_pairs(t)
    rows = [dict(r) for r in t["seller_reviews"]]
    rejects = []
    for r in requests(reqs, "review_seller"):
        pair = (r["seller_id"], r["actor_id"])
        rating = r["rating"]
        mode = r["mode"]
        if rating is None or not 1 <= rating <= 5 or mode not in ("upsert", "insert", "update"):
            rejects.append(r["seq"])
            continue
        if mode in ("upsert", "insert") and (r["actor_id"], r["seller_id"]) not in eligible:
            rejects.append(r["seq"])
            continue
        mine = [x for x in rows if x["seller_id"] is not None and x["user_id"] is not None
                and (x["seller_id"], x["user_id"]) == pair]
        if mode == "insert" and mine or mode == "update" and not mine:
            rejects.append(r["seq"])
            continue
        comment = None if blank(r["comment"]) else r["comment"]
        if mine:
            target = min(mine, key=lambda x: x["id"] if x["id"] is not None else float("inf"))
            target.update(rating=rating, comment=comment, date_reviewed=r["ts"])
        else:
            rows.append({"id": None, "seller_id": pair[0], "user_id": pair[1], "rating": rating, "comment": comment,
                         "date_reviewed": r["ts"]})
    return rows, rejects


def wish_adds(t, reqs):
    accounts = {a["id"] for a in t["accounts"]}
    products = {p["id"] for p in t["products"]}
    wishes = {(w["uid"], w["pid"]): dict(w) for w in t["wishes"]}
    rejects = []
    for r in requests(reqs, "wish_add"):
        if r["actor_id"] not in accounts or r["product_id"] not in products:
            rejects.append(r["seq"])
            continue
        key = (r["actor_id"], r["product_id"])
        wishes.setdefault(key, {"id": None, "uid": key[0], "pid": key[1]})["time_added"] = r["ts"]
    return list(wishes.values()), rejects


DELETES = {
    "cart_remove": ("cart_items", ("actor_id", "product_id", "seller_id"), ("uid", "pid", "seller_id")),
    "listing_remove": ("inventory", ("actor_id", "product_id"), ("seller_id", "product_id")),
    "wish_remove": ("wishes", ("target_id", "actor_id"), ("id", "uid")),
    "review_product_delete": ("product_reviews", ("product_id", "actor_id"), ("product_id", "user_id")),
    "review_seller_delete": ("seller_reviews", ("seller_id", "actor_id"), ("seller_id", "user_id")),
}


def deletes(t, reqs):
    tables = {name: [dict(x) for x in t[name]] for name, _, _ in DELETES.values()}
    counts = {}
    for r in requests(reqs, *DELETES):
        name, rcols, tcols = DELETES[r["op"]]
        key = tuple(r[c] for c in rcols)
        if None in key:
            counts[r["seq"]] = 0
            continue
        before = len(tables[name])
        tables[name] = [x for x in tables[name] if tuple(x[c] for c in tcols) != key]
        counts[r["seq"]] = before - len(tables[name])
    return tables, counts


def fulfilments(t, reqs):
    lines = {}
    for line in t["order_lines"]:
        lines.setdefault(line["id"], dict(line))
    rejects = []
    for r in requests(reqs, "fulfill"):
        line = lines.get(r["target_id"])
        if line is None or line["seller_id"] != r["actor_id"]:
            rejects.append(r["seq"])
            continue
        line.update(fulfillment_status="fulfilled", fulfilled_date=r["ts"])
    return list(lines.values()), rejects


def registrations(t, reqs):
    emails = {a["email"] for a in t["accounts"]}
    rows = [dict(a) for a in t["accounts"]]
    rejects = []
    for r in requests(reqs, "register"):
        email, first, last = strip(r["email"]), strip(r["firstname"]), strip(r["lastname"])
        if not first or not last or blank(r["password_hash"]) or email is None or not EMAIL.fullmatch(email) \
                or email in emails:
            rejects.append(r["seq"])
            continue
        emails.add(email)
        rows.append({"id": None, "email": email, "password": r["password_hash"], "firstname": first, "lastname": last,
                     "address": strip(r["address"]) or None, "balance": Decimal("0.00")})
    return rows, rejects


def profile_updates(t, reqs):
    accounts = {a["id"]: dict(a) for a in t["accounts"]}
    holders = {}
    for a in t["accounts"]:
        holders.setdefault(a["email"], set()).add(a["id"])
    claimed = {}
    rejects = []
    for r in requests(reqs, "profile_update"):
        a = accounts.get(r["actor_id"])
        email, first, last = strip(r["email"]), strip(r["firstname"]), strip(r["lastname"])
        if a is None or not email or not first or not last:
            rejects.append(r["seq"])
            continue
        if holders.get(email, set()) - {a["id"]} or claimed.get(email, a["id"]) != a["id"]:
            rejects.append(r["seq"])
            continue
        claimed.setdefault(email, a["id"])
        a.update(email=email, firstname=first, lastname=last, address=strip(r["address"]) or None)
    return list(accounts.values()), rejects


def balance_changes(t, reqs):
    accounts = {a["id"]: dict(a) for a in t["accounts"]}
    rejects = []
    for r in requests(reqs, "balance"):
        a = accounts.get(r["actor_id"])
        exact = exact_number(r["amount"])
        amount = parse_money(r["amount"])
        if a is None or exact is None or exact <= 0 or amount is None or r["mode"] not in ("deposit", "withdraw"):
            rejects.append(r["seq"])
            continue
        current = a["balance"] if a["balance"] is not None else Decimal("0")
        if r["mode"] == "withdraw":
            if amount > current:
                rejects.append(r["seq"])
                continue
            a["balance"] = current - amount
        else:
            a["balance"] = current + amount
    return {i: a["balance"] for i, a in accounts.items()}, rejects


def allocate(t, checkout_requests):
    """(seq, line_id) -> (seller_id, price, reason) judging each request alone."""
    products = {p["id"]: p for p in t["products"]}
    out = {}
    for req in checkout_requests:
        stock = {(i["seller_id"], i["product_id"]): i["quantity"] for i in t["inventory"]}
        prices = {(i["seller_id"], i["product_id"]): i["seller_price"] for i in t["inventory"]}
        lines = sorted((c for c in t["cart_items"] if c["uid"] == req["uid"] and c["pid"] in products),
                       key=lambda c: c["id"])
        picks, failed = {}, False
        for c in lines:
            own = (c["seller_id"], c["pid"])
            if own in stock and stock[own] >= c["quantity"]:
                chosen = c["seller_id"]
            else:
                options = sorted(s for (s, p), q in stock.items() if p == c["pid"] and q >= c["quantity"])
                chosen = options[0] if options else None
            if chosen is None:
                failed = True
            else:
                stock[(chosen, c["pid"])] -= c["quantity"]
            price = None if chosen is None else prices[(chosen, c["pid"])]
            picks[c["id"]] = (chosen, price if price is not None else products[c["pid"]]["price"])
        for line_id, (seller, price) in picks.items():
            out[(req["seq"], line_id)] = (None, None, "insufficient_stock") if failed else (seller, price, None)
    return out


def _coupon(code) -> bool:
    return code is not None and code.strip().upper() == "SAVE10"


def replay_checkout(t, requests):
    """Apply checkout requests one at a time in seq order.

    Returns outcomes {seq: (status, reason, total, balance, lines)}, stock {(seller, product): qty},
    balances {id: balance} and the cart lines left.
    """
    products = {p["id"]: p for p in t["products"]}
    stock = {(i["seller_id"], i["product_id"]): i["quantity"] for i in t["inventory"]}
    prices = {(i["seller_id"], i["product_id"]): i["seller_price"] for i in t["inventory"]}
    balances = {a["id"]: a["balance"] for a in t["accounts"]}
    carts = {}
    for c in t["cart_items"]:
        carts.setdefault(c["uid"], []).append(c)
    zero = Decimal("0.00")

    def judge(req, lines, balance):
        """(reason, picks, total, stock afterwards)"""
        if not lines:
            return "empty_cart", None, None, stock
        estimate = zero
        for c in lines:
            p = prices.get((c["seller_id"], c["pid"]))
            estimate += (p if p is not None else products[c["pid"]]["price"]) * c["quantity"]
        if balance < estimate:
            return "insufficient_balance", None, None, stock
        left = dict(stock)
        picks = []
        for c in lines:
            own = (c["seller_id"], c["pid"])
            if own in left and left[own] >= c["quantity"]:
                chosen = c["seller_id"]
            else:
                options = sorted(s for (s, p), q in left.items() if p == c["pid"] and q >= c["quantity"])
                if not options:
                    return "insufficient_stock", None, None, stock
                chosen = options[0]
            left[(chosen, c["pid"])] -= c["quantity"]
            price = prices[(chosen, c["pid"])]
            picks.append((c["id"], c["pid"], chosen, c["quantity"], price if price is not None else products[c["pid"]]["price"]))
        subtotal = sum((q * p for *_, q, p in picks), zero)
        rate = Decimal("0.10") if _coupon(req["coupon"]) else zero
        total = max(zero, subtotal - (subtotal * rate).quantize(CENT, rounding=ROUND_HALF_UP))
        if balance < total:
            return "insufficient_balance_after_select", None, None, stock
        return None, picks, total, left

    out = {}
    for req in sorted(requests, key=lambda r: r["seq"]):
        uid = req["uid"]
        lines = sorted((c for c in carts.get(uid, []) if c["pid"] in products), key=lambda c: c["id"])
        reason, picks, total, stock = judge(req, lines, balances.get(uid) or zero)
        told = None
        if reason is None:
            changes = [(uid, -total)] + [(seller, q * p) for _, _, seller, q, p in picks]
            for account, delta in changes:
                if account in balances:
                    balances[account] = (balances[account] or zero) + delta
            carts[uid] = []
            told = [(*pick, stock[pick[2], pick[1]], balances.get(pick[2])) for pick in picks]
        status = "accepted" if reason is None else "rejected"
        out[req["seq"]] = (status, reason, total, balances.get(uid) or zero, told)
    return out, stock, balances, [c["id"] for cart in carts.values() for c in cart]


def replay_batch(t, reqs):
    """Apply requests of all kinds one at a time in seq order.

    Returns ({table: rows}, {seq: (status, reason)}); new rows have the id None.
    """
    accounts = {a["id"]: dict(a) for a in t["accounts"]}
    products = {p["id"]: dict(p) for p in t["products"]}
    lines = {line["id"]: dict(line) for line in t["order_lines"]}
    tables = {"accounts": list(accounts.values()), "products": list(products.values()), "order_lines": list(lines.values())}
    keys = {"cart_items": ("uid", "pid", "seller_id"), "inventory": ("seller_id", "product_id"), "wishes": ("uid", "pid"),
            "product_reviews": ("product_id", "user_id"), "seller_reviews": ("seller_id", "user_id")}
    groups = {name: {} for name in keys}
    for name, key in keys.items():
        for row in t[name]:
            groups[name].setdefault(tuple(row[k] for k in key), []).append(dict(row))
    offers = {}
    for (seller, product), rows in groups["inventory"].items():
        offers.setdefault(product, {})[seller] = rows
    wishes = {w["id"]: w for w in t["wishes"]}
    eligible = eligible_pairs(t)
    held = {"email": {}, "name": {}}
    for field, rows in (("email", t["accounts"]), ("name", t["products"])):
        for row in rows:
            held[field].setdefault(row[field], set()).add(row["id"])
    most = 2**31 - 1

    def claim(field, text, row):
        if held[field].get(text, set()) - {row}:
            return False
        held[field].setdefault(text, set()).add(row)
        return True

    def apply(r):
        op, actor, product, seller, rating = r["op"], r["actor_id"], r["product_id"], r["seller_id"], r["rating"]
        number = parse_int(r["value"])
        price = parse_money(r["amount"])
        bad_price = r["amount"] is not None and (price is None or price < 0)
        known, sold = actor in accounts, product in products
        if op in DELETES:
            name = DELETES[op][0]
            if op == "wish_remove":
                wish = wishes.get(r["target_id"])
                if wish is None or wish["uid"] != actor:
                    return "ignored"
                rows = groups[name].get((actor, wish["pid"]), [])
                gone = [x for x in rows if x["id"] == r["target_id"]]
            else:
                key = {"cart_remove": (actor, product, seller), "listing_remove": (actor, product),
                       "review_product_delete": (product, actor), "review_seller_delete": (seller, actor)}[op]
                rows = groups[name].get(key, []) if None not in key else []
                gone = list(rows)
            rows[:] = [x for x in rows if x not in gone]
            return None if gone else "ignored"
        if op == "cart_add":
            if not known or not sold or (seller is not None and seller not in accounts):
                return "missing"
            if seller is None:
                stocked = [s for s, rows in offers.get(product, {}).items() if any(x["quantity"] > 0 for x in rows)]
                seller = min(stocked, default=None)
                if seller not in accounts:
                    return "missing"
            n = 1 if number is None else max(1, number)
            rows = groups["cart_items"].setdefault((actor, product, seller), [])
            if not rows:
                rows.append({"id": None, "uid": actor, "pid": product, "seller_id": seller, "quantity": n, "saved": False, "time_added": r["ts"]})
                return None
            if any(x["quantity"] + n > most for x in rows):
                return "refused"
            for x in rows:
                x["quantity"] += n
            return None
        if op == "cart_update":
            rows = groups["cart_items"].get((actor, product, seller), [])
            if not rows or r["mode"] not in ("quantity", "saved"):
                return "ignored"
            for x in rows:
                if r["mode"] == "quantity":
                    x["quantity"] = 1 if number is None else max(1, number)
                else:
                    x["saved"] = r["value"] not in ("false", "")
            return None
        if op in ("restock", "listing_add", "listing_update"):
            if op == "listing_add" and r["value"] is None:
                number = 0
            if number is None or number < (op == "restock") or bad_price:
                return "invalid"
            rows = groups["inventory"].get((actor, product), [])
            if op == "listing_update":
                for x in rows:
                    x.update(quantity=number, seller_price=price)
                return None if rows else "ignored"
            if not known or not sold:
                return "missing"
            if op == "listing_add":
                if products[product]["available"] is not True:
                    return "refused"
                if rows:
                    return "taken"
            if not rows:
                rows = groups["inventory"].setdefault((actor, product), rows)
                offers.setdefault(product, {})[actor] = rows
                rows.append({"seller_id": actor, "product_id": product, "quantity": number, "seller_price": price})
                return None
            if any(x["quantity"] + number > most for x in rows):
                return "refused"
            for x in rows:
                x["quantity"] += number
                x["seller_price"] = x["seller_price"] if price is None else price
            return None
        if op in ("product_create", "product_edit"):
            name, description, image, price, category = _clean_product(t, r)
            new = {"name": name, "description": description, "image_url": image, "price": price, "category_id": category}
            if not name or price is None or price < 0:
                return "invalid"
            if op == "product_create":
                if not claim("name", name, ("new", r["seq"])):
                    return "taken"
                tables["products"].append({"id": None, "available": True, "creator_id": actor, **new})
                return None
            if not sold:
                return "missing"
            if products[product]["creator_id"] not in (None, actor):
                return "refused"
            if not claim("name", name, product):
                return "taken"
            products[product].update(new)
            return None
        if op in ("review_product", "review_product_new"):
            if rating is None or not 1 <= rating <= 5 or blank(r["comment"]):
                return "invalid"
            if not known or not sold:
                return "missing"
            rows = groups["product_reviews"].setdefault((product, actor), [])
            if rows and op == "review_product_new":
                return "taken"
            rows[:] = [{"review_id": None, "product_id": product, "user_id": actor, "rating": rating, "comment": r["comment"], "date_reviewed": r["ts"]}]
            return None
        if op == "review_seller":
            mode = r["mode"]
            if rating is None or not 1 <= rating <= 5 or mode not in ("upsert", "insert", "update"):
                return "invalid"
            rows = groups["seller_reviews"].get((seller, actor), []) if None not in (seller, actor) else []
            if mode == "update" and not rows:
                return "missing"
            if mode != "update" and (actor, seller) not in eligible:
                return "refused"
            if mode == "insert" and rows:
                return "taken"
            if not rows:
                rows = groups["seller_reviews"].setdefault((seller, actor), rows)
                rows.append({"id": None, "seller_id": seller, "user_id": actor})
            comment = None if blank(r["comment"]) else r["comment"]
            min(rows, key=lambda x: x["id"] or 0).update(rating=rating, comment=comment, date_reviewed=r["ts"])
            return None
        if op == "wish_add":
            if not known or not sold:
                return "missing"
            rows = groups["wishes"].setdefault((actor, product), [])
            if not rows:
                rows.append({"id": None, "uid": actor, "pid": product})
            for x in rows:
                x["time_added"] = r["ts"]
            return None
        if op == "fulfill":
            line = lines.get(r["target_id"])
            if line is None or line["seller_id"] != actor:
                return "missing" if line is None else "refused"
            line.update(fulfillment_status="fulfilled", fulfilled_date=r["ts"])
            return None
        if op in ("register", "profile_update"):
            email, first, last = strip(r["email"]), strip(r["firstname"]), strip(r["lastname"])
            new = {"email": email, "firstname": first, "lastname": last, "address": strip(r["address"]) or None}
            if not email or not first or not last:
                return "invalid"
            if op == "register":
                if blank(r["password_hash"]) or not EMAIL.fullmatch(email):
                    return "invalid"
                if not claim("email", email, ("new", r["seq"])):
                    return "taken"
                tables["accounts"].append({"id": None, "password": r["password_hash"], "balance": Decimal(0), **new})
                return None
            if not known:
                return "missing"
            if not claim("email", email, actor):
                return "taken"
            accounts[actor].update(new)
            return None
        if op == "balance":
            exact = exact_number(r["amount"])
            if exact is None or exact <= 0 or price is None or r["mode"] not in ("deposit", "withdraw"):
                return "invalid"
            if not known:
                return "missing"
            balance = (accounts[actor]["balance"] or Decimal(0)) + (price if r["mode"] == "deposit" else -price)
            if balance >= Decimal("1e10") or r["mode"] == "withdraw" and balance < 0:
                return "refused"
            accounts[actor]["balance"] = balance
            return None
        return "invalid"

    outcomes = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        if r["seq"] not in outcomes:
            reason = apply(r)
            status = "applied" if reason is None else "ignored" if reason == "ignored" else "rejected"
            outcomes[r["seq"]] = (status, reason if status == "rejected" else None)
    for name, rows in groups.items():
        tables[name] = [x for group in rows.values() for x in group]
    return tables, outcomes
