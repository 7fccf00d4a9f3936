"""Plain-Python versions of the order rules, applied one request at a time.

They read the same Parquet files with pandas and follow the rules literally,
so the Spark jobs can be checked against them on small tables.
"""

from __future__ import annotations

import decimal

import pyarrow.parquet as pq

STATUSES = ("placed", "in preparation", "ready to ship", "shipped")


def rtrim(x):
    return x.rstrip(" ") if isinstance(x, str) else x


def norm(x):
    return x.strip(" ").lower() if isinstance(x, str) else None


def load(d, name):
    df = pq.read_table(f"{d}/{name}.parquet").to_pandas(integer_object_nulls=True, date_as_object=True)
    return df.astype(object).where(df.notna(), None)


def clean_lines(d):
    it = load(d, "order_items")
    rows = {(rtrim(r.order_id), rtrim(r.product_id), r.paid_price, r.quantity) for r in it.itertuples()}
    by_key = {}
    for o, p, pp, q in rows:
        by_key.setdefault((o, p), []).append(q)
    return {k: v[0] for k, v in by_key.items() if len(v) == 1}


def orders_state(d):
    o = load(d, "shop_orders")
    st = {}
    for r in o.itertuples():
        k = rtrim(r.order_id)
        s = norm(r.status)
        st[k] = min(st[k], s, key=lambda x: (x is not None, x)) if k in st else s
    card = {}
    for r in o.itertuples():
        k = rtrim(r.order_id)
        c = rtrim(r.card_id)
        card[k] = c if k not in card else min(card[k], c)
    return st, card


def products(d):
    p = load(d, "products")
    return {r.product_id: r for r in p.itertuples()}


def unit_price(prod):
    if prod is None or prod.sales_price is None or prod.discount is None:
        return None
    v = (decimal.Decimal(1) - prod.discount) * prod.sales_price
    return v.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def order_totals(d, lines, prods):
    st, _ = orders_state(d)
    tot = {}
    for (o, p), q in lines.items():
        pp = unit_price(prods.get(p))
        if pp is not None and q is not None:
            tot[o] = tot.get(o, decimal.Decimal(0)) + pp * q
    out = {}
    for o in st:
        t = tot.get(o)
        out[o] = t if t is not None and abs(t) <= decimal.Decimal("99999999.99") else None
    return out


def requests(d, action):
    r = load(d, "order_requests")
    seen, out = set(), []
    for x in sorted(r.itertuples(), key=lambda x: x.request_id):
        if x.action == action and x.request_id not in seen:
            seen.add(x.request_id)
            out.append(x)
    return out


def admission(d):
    st, _ = orders_state(d)
    lines = clean_lines(d)
    prods = products(d)
    stock = {k: v.quantity for k, v in prods.items()}
    first = {}
    for x in requests(d, "set_status"):
        o = rtrim(x.order_id)
        if norm(x.status) == "placed" and o in st and st[o] != "placed" and o not in first:
            first[o] = x.request_id
    by_order = {}
    for (o, p), q in lines.items():
        by_order.setdefault(o, []).append((p, q))
    out = {}
    for o, rid in sorted(first.items(), key=lambda kv: kv[1]):
        ls = by_order.get(o, [])
        short = any(p in stock and q is not None and stock[p] - max(q, 0) < 0 for p, q in ls)
        unknown = any(p not in stock for p, q in ls)
        nullq = any(q is None for p, q in ls)
        reason = "insufficient_stock" if short else "unknown_product" if unknown else "null_quantity" if nullq else None
        if reason is None:
            for p, q in ls:
                stock[p] -= max(q, 0)
        out[rid] = (o, reason is None, reason)
    return out, stock


def shipment_charges(d):
    st, card = orders_state(d)
    lines = clean_lines(d)
    prods = products(d)
    totals = order_totals(d, lines, prods)
    cards = load(d, "cards")
    rows = {}
    for r in cards.itertuples():
        key = (rtrim(r.card_id),) + tuple(r[2:])
        rows.setdefault(rtrim(r.card_id), set()).add(key)
    last4 = {}
    for k, v in rows.items():
        if len(v) == 1:
            num = next(iter(v))[1]
            last4[k] = num.replace(" ", "")[-4:] if num is not None else None
    cur = dict(st)
    out = {}
    for x in requests(d, "set_status"):
        o, s = rtrim(x.order_id), norm(x.status)
        if o not in cur or s not in STATUSES:
            continue
        if s == "shipped" and cur[o] != "shipped":
            l4, amt = last4.get(card[o]), totals.get(o)
            msg = None
            if l4 is not None and amt is not None:
                msg = (f"Credit Card ending with {l4} is charged ${amt:.2f} for the order with order id {o}.")
            out[x.request_id] = (o, l4, amt, msg)
        cur[o] = s
    return out


def _admit(cands, by_order, stock):
    out = {}
    for rid, o in sorted(cands):
        ls = by_order.get(o, [])
        short = any(p in stock and q is not None and stock[p] - max(q, 0) < 0 for p, q in ls)
        unknown = any(p not in stock for p, q in ls)
        nullq = any(q is None for p, q in ls)
        reason = "insufficient_stock" if short else "unknown_product" if unknown else "null_quantity" if nullq else None
        if reason is None:
            for p, q in ls:
                stock[p] -= max(q, 0)
        out[rid] = reason
    return out


def set_order_status(d):
    """request_id -> (applied, reason, new_status, charged), one request per order applied."""
    st, _ = orders_state(d)
    lines = clean_lines(d)
    stock = {k: v.quantity for k, v in products(d).items()}
    by_order = {}
    for (o, p), q in lines.items():
        by_order.setdefault(o, []).append((p, q))
    reqs = [(x.request_id, rtrim(x.order_id), norm(x.status)) for x in requests(d, "set_status")]
    reason, winner = {}, {}
    for rid, o, s in reqs:
        if o not in st:
            reason[rid] = "not_found"
        elif s not in STATUSES:
            reason[rid] = "invalid_status"
        elif o in winner:
            reason[rid] = "conflict"
        else:
            reason[rid] = None
            winner[o] = (rid, s)
    placing = [(rid, o) for o, (rid, s) in winner.items() if s == "placed" and st[o] != "placed"]
    reason.update({rid: r for rid, r in _admit(placing, by_order, stock).items()})
    final = dict(st)
    for o, (rid, s) in winner.items():
        if reason[rid] is None:
            final[o] = s
    out = {}
    for rid, o, s in reqs:
        applied = reason[rid] is None
        out[rid] = (applied, reason[rid], final.get(o), applied and s == "shipped" and st.get(o) != "shipped")
    return out
