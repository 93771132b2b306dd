"""A plain-Python model of the warehouse loads, row by row, for small inputs.

It follows the load rules directly (dicts and Decimal arithmetic, no Spark) so the
distributed implementation can be compared with an independent one."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal

CUSTOMER_COLS = ["customer_id", "first_name", "last_name", "postal_code", "city", "country", "score"]
PRODUCT_COLS = ["product_id", "product_name", "category", "sub_category"]
ORDER_HASHED = ["order_id", "customer_id", "product_id", "quantity"]
COUNTRIES = {"UNITED STATES", "GERMANY", "ITALY", "FRANCE"}
CATEGORIES = {"OFFICE SUPPLIES", "FURNITURE", "TECHNOLOGY"}


def _none(v):
    if v is None:
        return None
    try:
        if v != v:  # NaN
            return None
    except TypeError:
        pass
    return v


def _text(v):
    return None if v is None else str(v)


def _trim(v):
    return None if v is None else v.strip(" ")


def fingerprint(row: dict, cols, upper: bool) -> str:
    parts = []
    for c in cols:
        v = row[c]
        t = "" if v is None else str(v)
        parts.append(t.upper() if upper else t)
    return hashlib.sha256("|".join(parts).encode("utf-8")).hexdigest()


def clean_customer(r: dict) -> dict:
    out = dict(r)
    for c in ("first_name", "last_name", "city", "country"):
        out[c] = _trim(r[c])
    if out["country"] is not None and out["country"].upper() == "USA":
        out["country"] = "United States"
    return out


def clean_product(r: dict) -> dict:
    out = dict(r)
    for c in ("product_name", "category", "sub_category"):
        out[c] = _trim(r[c])
    return out


def parse_date(v):
    if v is None:
        return None
    t = v.strip(" ").replace("-", "/").replace(".", "/")
    if not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t):
        raise ValueError(v)
    d, m, y = (int(x) for x in t.split("/"))
    return dt.date(y, m, d)


def parse_amount(v):
    if v is None:
        return None
    t = v.strip(" ").replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
        raise ValueError(v)
    return Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP)


def q(v, places):
    return None if v is None else v.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def order_line(r: dict) -> dict:
    g, qty, p = parse_amount(r["sales"]), r["quantity"], parse_amount(r["unit_price"])
    disc, profit = parse_amount(r["discount"]), parse_amount(r["profit"])
    ext = None if qty is None or p is None else qty * p
    bad = g is None or g <= 0 or (ext is not None and g != ext)
    gross = (None if ext is None else abs(ext)) if bad and p is not None and p != 0 else g
    if p is None or p == 0:
        price = None if (g is None or not qty) else q(abs(g / qty), 3)
    elif p < 0:
        price = abs(p)
    else:
        price = p
    net = None if disc is None or gross is None else q((1 - disc) * gross, 2)
    out = dict(
        order_id=r["order_id"],
        customer_id=r["customer_id"],
        product_id=r["product_id"],
        order_date=parse_date(r["order_date"]),
        shipping_date=parse_date(r["shipping_date"]),
        gross_sales=q(gross, 3),
        net_sales=q(net, 3),
        quantity=qty,
        discount=q(disc, 3),
        profit=q(profit, 3),
        unit_price=q(price, 3),
    )
    out["dwh_row_hash"] = fingerprint(out, ORDER_HASHED, False)
    return out


def _surplus(values):
    present = [v for v in values if v is not None]
    return len(present) - len(set(present))


def order_checks(rows):
    def f_gross(r):
        g, qq, p = r["gross_sales"], r["quantity"], r["unit_price"]
        return g is None or g <= 0 or (qq is not None and p is not None and g != qq * p)

    def f_qty(r):
        g, qq, p = r["gross_sales"], r["quantity"], r["unit_price"]
        return qq is None or qq <= 0 or (p is not None and p != 0 and g is not None and qq * p != g)

    def f_price(r):
        g, qq, p = r["gross_sales"], r["quantity"], r["unit_price"]
        return p is None or p <= 0 or (qq is not None and qq != 0 and g is not None and p * qq != g)

    pairs = [(r["order_id"], r["product_id"]) for r in rows]
    return {
        "UNQ_ORDER_ID_PRODUCT_ID": (len(pairs) - len(set(pairs)), True),
        "ORDER_ID_NULL": (sum(r["order_id"] is None for r in rows), True),
        "CUSTOMER_ID_NULL": (sum(r["customer_id"] is None for r in rows), True),
        "PRODUCT_ID_NULL": (sum(r["product_id"] is None for r in rows), True),
        "INVALID_GROSS_SALES": (sum(f_gross(r) for r in rows), False),
        "INVALID_QUANTITY": (sum(f_qty(r) for r in rows), False),
        "INVALID_UNIT_PRICE": (sum(f_price(r) for r in rows), False),
        "INVALID_PROFIT": (
            sum(r["profit"] is not None and r["net_sales"] is not None and r["profit"] >= r["net_sales"] for r in rows),
            False,
        ),
    }


def _comparable(v, text):
    if text:
        return ("" if v is None else v).upper()
    return -1 if v is None else v


class Model:
    def __init__(self):
        self.silver = {"customers": {}, "products": {}}
        self.silver_orders: list[dict] = []
        self.dims = {"customers": {}, "products": {}}
        self.fact: dict[tuple, dict] = {}
        self.steps: list[dict] = []
        self.dq: list[dict] = []

    def _step(self, d, name, status, **counts):
        self.steps.append(dict(delivery=d, step_name=name, step_status=status, **counts))

    def load_upsert(self, d, kind, raw_rows):
        id_col = "customer_id" if kind == "customers" else "product_id"
        cols = CUSTOMER_COLS if kind == "customers" else PRODUCT_COLS
        clean = clean_customer if kind == "customers" else clean_product
        src = [clean(r) for r in raw_rows]
        for r in src:
            r["dwh_row_hash"] = fingerprint(r, cols, True)
        silver = self.silver[kind]
        delta = [r for r in src if not (r[id_col] is not None and r[id_col] in silver and silver[r[id_col]]["dwh_row_hash"] == r["dwh_row_hash"])]
        n = len(src)
        if not delta:
            self._step(d, f"load_silver_{kind}", "NO_OPERATION", rows_in_source=n, rows_to_load=0, rows_updated=0, rows_inserted=0)
            return True
        ids = [r[id_col] for r in delta]
        checks = {"PK_NULL": (sum(i is None for i in ids), True), "PK_DUPLICATE": (_surplus(ids), True)}
        if kind == "customers":
            checks["INVALID_COUNTRY"] = (sum(r["country"] is not None and r["country"].upper() not in COUNTRIES for r in delta), False)
            checks["INVALID_SCORE"] = (sum(r["score"] is None or r["score"] < 0 for r in delta), False)
        else:
            checks["INVALID_CATEGORY"] = (sum(r["category"] is not None and r["category"].upper() not in CATEGORIES for r in delta), False)
        for name, (failed, _c) in checks.items():
            self.dq.append(dict(delivery=d, dq_table_name=kind, dq_check_name=name, rows_checked=len(delta), rows_failed=failed))
        critical = any(c and f for f, c in checks.values()) or _surplus([r[id_col] for r in src]) > 0
        if critical:
            self._step(d, f"load_silver_{kind}", "FAILED", rows_in_source=n, rows_to_load=len(delta), rows_updated=0, rows_inserted=0)
            return False
        updates = 0
        for r in delta:
            row = {c: r[c] for c in cols}
            row["dwh_row_hash"] = r["dwh_row_hash"]
            if r[id_col] in silver:
                updates += 1
            silver[r[id_col]] = row
        self._step(d, f"load_silver_{kind}", "SUCCESSFUL", rows_in_source=n, rows_to_load=len(delta), rows_updated=updates, rows_inserted=len(delta) - updates)
        return True

    def load_orders(self, d, raw_rows):
        src = [order_line(r) for r in raw_rows]
        loaded = {(r["order_id"], r["product_id"], r["dwh_row_hash"]) for r in self.silver_orders}
        delta = [
            r for r in src if r["order_id"] is None or r["product_id"] is None or (r["order_id"], r["product_id"], r["dwh_row_hash"]) not in loaded
        ]
        n = len(src)
        if not delta:
            self._step(d, "load_silver_orders", "NO_OPERATION", rows_in_source=n, rows_to_load=0, rows_updated=0, rows_inserted=0)
            return True
        checks = order_checks(delta)
        for name, (failed, _c) in checks.items():
            self.dq.append(dict(delivery=d, dq_table_name="orders", dq_check_name=name, rows_checked=len(delta), rows_failed=failed))
        if any(c and f for f, c in checks.values()):
            self._step(d, "load_silver_orders", "FAILED", rows_in_source=n, rows_to_load=len(delta), rows_updated=0, rows_inserted=0)
            return False
        self.silver_orders.extend(delta)
        self._step(d, "load_silver_orders", "SUCCESSFUL", rows_in_source=n, rows_to_load=len(delta), rows_updated=0, rows_inserted=len(delta))
        return True

    def load_dim(self, d, kind):
        id_col, key_col = ("customer_id", "customer_key") if kind == "customers" else ("product_id", "product_key")
        cols = CUSTOMER_COLS if kind == "customers" else PRODUCT_COLS
        attrs = cols[1:]
        text = {"first_name", "last_name", "city", "country", "product_name", "category", "sub_category"}
        dim = self.dims[kind]
        silver = self.silver[kind]
        changes = []
        for i, r in silver.items():
            cur = dim.get(i)
            if cur is None or any(_comparable(r[a], a in text) != _comparable(cur[a], a in text) for a in attrs):
                changes.append(r)
        if not changes:
            self._step(d, f"load_gold_dim_{kind}", "NO_OPERATION", rows_in_source=len(silver), rows_to_load=0, rows_updated=0, rows_inserted=0)
            return True
        top = max((v[key_col] for v in dim.values()), default=100)
        new_ids = sorted(r[id_col] for r in changes if r[id_col] not in dim)
        keys = {i: top + k + 1 for k, i in enumerate(new_ids)}
        updates = 0
        for r in changes:
            if r[id_col] in dim:
                updates += 1
                key = dim[r[id_col]][key_col]
            else:
                key = keys[r[id_col]]
            dim[r[id_col]] = {key_col: key, **{c: r[c] for c in cols}}
        self._step(d, f"load_gold_dim_{kind}", "SUCCESSFUL", rows_in_source=len(silver), rows_to_load=len(changes), rows_updated=updates, rows_inserted=len(changes) - updates)
        return True

    def load_fact(self, d):
        ck = {i: v["customer_key"] for i, v in self.dims["customers"].items()}
        pk = {i: v["product_key"] for i, v in self.dims["products"].items()}
        kept = []
        for r in self.silver_orders:
            row = dict(r)
            row["customer_key"] = ck.get(r["customer_id"])
            row["product_key"] = pk.get(r["product_id"])
            if row["product_key"] is not None and (row["order_id"], row["product_key"]) in self.fact:
                continue
            for m in ("gross_sales", "net_sales", "discount", "profit", "unit_price"):
                row[m] = q(row[m], 2)
            kept.append(row)
        n = len(self.silver_orders)
        if not kept:
            self._step(d, "load_gold_fact_orders", "NO_OPERATION", rows_in_source=n, rows_to_load=0, rows_updated=0, rows_inserted=0)
            return True
        required = ["order_id", "customer_key", "product_key", "order_date", "gross_sales", "net_sales", "quantity", "discount", "profit", "unit_price"]
        pairs = [(r["order_id"], r["product_key"]) for r in kept]
        if any(r[c] is None for r in kept for c in required) or len(pairs) != len(set(pairs)):
            self._step(d, "load_gold_fact_orders", "FAILED", rows_in_source=n, rows_to_load=len(kept), rows_updated=0, rows_inserted=0)
            return False
        for r in kept:
            self.fact[(r["order_id"], r["product_key"])] = r
        self._step(d, "load_gold_fact_orders", "SUCCESSFUL", rows_in_source=n, rows_to_load=len(kept), rows_updated=0, rows_inserted=len(kept))
        return True

    def run(self, raw: dict[str, list[dict]]):
        deliveries = sorted({r["delivery"] for rows in raw.values() for r in rows})
        for d in deliveries:
            rows = {k: [r for r in v if r["delivery"] == d] for k, v in raw.items()}
            ok_c = self.load_upsert(d, "customers", rows["customers"])
            ok_p = self.load_upsert(d, "products", rows["products"])
            ok_o = self.load_orders(d, rows["orders"])
            ok_dc = self.load_dim(d, "customers") if ok_c else self._skip(d, "load_gold_dim_customers")
            ok_dp = self.load_dim(d, "products") if ok_p else self._skip(d, "load_gold_dim_products")
            if ok_o and ok_dc and ok_dp:
                self.load_fact(d)
            else:
                self._skip(d, "load_gold_fact_orders")
        return self

    def _skip(self, d, name):
        self._step(d, name, "SKIPPED")
        return False


def rows_of(df) -> list[dict]:
    """Rows of a pandas frame as dicts with None for missing values."""
    return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]
