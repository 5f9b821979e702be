"""Ten hand-made order messages covering the edge cases of the upsert rules.

All content is made up for the tests. Prices follow a five-product catalog.
"""

import datetime as dt
import json

PRODUCTS = {
    "P-001": ("Tent for three", "Outdoor", 210.50),
    "P-002": ("Kayak paddle", "Outdoor", 64.25),
    "P-003": ("Chess board", "Games", 27.10),
    "P-004": ("Camp stove", "Outdoor", 38.75),
    "P-005": ("Sketch pad", "Stationery", 3.60),
}


def _items(spec):
    out = []
    for pid, qty in spec:
        name, category, price = PRODUCTS[pid]
        out.append(
            {"product_id": pid, "product_name": name, "category": category, "quantity": qty,
             "unit_price": price, "line_total": round(price * qty, 2)}
        )
    return out


def _event(order, created_at, status, channel, payment, customer, items):
    lines = _items(items)
    cust = None
    if customer is not None:
        cid, country, segment = customer
        n = int(cid[2:])
        cust = {"customer_id": cid, "full_name": "Test Person", "email": f"user{n}@example.com",
                "country": country, "device": "web", "segment": segment, "age": 30}
    return json.dumps(
        {"order_id": f"ORD-20250101-{order:06d}", "created_at": created_at, "currency": "EUR", "status": status,
         "channel": channel, "payment_method": payment, "customer": cust, "items": lines,
         "total_amount": round(sum(li["unit_price"] * li["quantity"] for li in lines), 2)},
        ensure_ascii=False,
    )


# (seq, batch, text)
MESSAGES = [
    (0, 0, _event(1, "2025-01-01T10:05:00.123456+00:00", "paid", "web", "card", ("C-00001", "PL", "new"),
                  [("P-001", 1), ("P-005", 2)])),
    (1, 0, _event(2, "2025-01-01T10:59:59+00:00", "placed", "mobile", "paypal", ("C-00002", "DE", "returning"),
                  [("P-003", 1), ("P-003", 3)])),
    (2, 0, _event(3, "2025-01-01T11:00:00+00:00", "cancelled", "partner", "cod", ("C-00001", "UK", "loyal"),
                  [("P-002", 1)])),
    (3, 0, _event(4, "2025-01-01T11:30:00+00:00", "placed", "web", "card", ("C-00003", "ES", "new"), [])),
    (4, 1, _event(1, "2025-01-01T12:00:00+00:00", "placed", "web", "card", ("C-00004", "FR", "premium"),
                  [("P-001", 2), ("P-004", 1)])),
    (5, 1, _event(5, "2025-01-02T00:30:00+02:00", "paid", "mobile", "card", ("C-00001", "US", "loyal"),
                  [("P-005", 1)])),
    (6, 1, "{bad"),
    (7, 1, _event(6, "2025-01-01T13:00:00+00:00", "paid", "web", "card", None, [("P-001", 1)])),
    (8, 1, _event(7, "nope", "paid", "web", "cod", ("C-00002", "DE", "returning"), [("P-003", 1)])),
]
MESSAGES.append((9, 2, MESSAGES[5][2]))

BASE_TS = dt.datetime(2025, 1, 1, 9, 0, 0)


def message_rows(batches=None):
    return [
        (0, seq, BASE_TS + dt.timedelta(seconds=seq), text.encode("utf-8"))
        for seq, batch, text in MESSAGES
        if batches is None or batch in batches
    ]


def order_id(n):
    return f"ORD-20250101-{n:06d}"
