"""A direct, row-by-row statement of the report's rules in plain Python, for tests.

Inputs are lists of dicts with canonical columns (amounts already parsed to
Decimal).  Joins are nested loops and distinct counts are sets: slow, obvious.
"""

from collections import defaultdict
from decimal import Decimal

ZERO = Decimal("0.00")


def same(a, b, null_keys_match=True):
    if a is None or b is None:
        return null_keys_match and a is None and b is None
    return a == b


def attribute(rows, territory, null_keys_match=True):
    out = []
    for r in rows:
        hits = [t for t in territory if same(r["code"], t["code"], null_keys_match)]
        if hits:
            out += [dict(r, head=t["head"], asmname=t["asmname"], mapped=True) for t in hits]
        else:
            out.append(dict(r, head=None, asmname=None, mapped=False))
    return out


def report(territory, orders, payments, null_keys_match=True, gateway_column=True):
    captured = [o for o in orders if o["pg_type"] == "PG-2" and o["status"] is not None and o["status"].lower() == "captured"]
    accepted = [p for p in payments if p["status"] is not None and p["status"].lower() == "accepted"
                and (not gateway_column or p["pg_type"] == "PG-5")]
    matched = []
    for p in accepted:
        hits = [o for o in orders if p["order_id"] is not None and p["order_id"] == o["request_no"]]
        if hits:
            matched += [dict(p, code=o["code"], retailer=o["retailer"], order_found=True) for o in hits]
        else:
            matched.append(dict(p, code=None, retailer=None, order_found=False))
    pg2 = attribute(captured, territory, null_keys_match)
    pg5 = attribute(matched, territory, null_keys_match)
    money = defaultdict(lambda: [ZERO, ZERO])
    outlets = defaultdict(lambda: [set(), set()])
    for ch, rows, amount in ((0, pg2, "amount"), (1, pg5, "total_amount")):
        for r in rows:
            if r["head"] is None or r["asmname"] is None:
                continue
            key = (r["head"], r["asmname"])
            money[key][ch] += r[amount]
            if r["retailer"] is not None:
                outlets[key][ch].add(r["retailer"])
    unmatched = sum((r["total_amount"] for r in pg5 if r["head"] is None), ZERO)
    details = []
    for key in money:
        f2, f5 = money[key]
        if not (f2 > 0 or f5 > 0):
            continue
        o2, o5 = outlets[key]
        details.append((key[0], key[1], f2, len(o2), f5, len(o5), f2 + f5, len(o2 | o5)))
    details.sort(key=lambda d: (d[0].encode(), d[1].encode()))
    out = []
    for head in sorted({d[0] for d in details}, key=str.encode):
        rows = [d for d in details if d[0] == head]
        out += [("detail", *d) for d in rows]
        sums = [sum(d[i] for d in rows) for i in range(2, 8)]
        out.append(("subtotal", head + " Total", "", *sums))
    if details:
        sums = [sum(d[i] for d in details) for i in range(2, 8)]
        sums[2] += unmatched
        sums[4] += unmatched
        out.append(("grand_total", "Grand Total", "", *sums))
    return [(i + 1, *r) for i, r in enumerate(out)], unmatched
