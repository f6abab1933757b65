"""Gate and labels on generated groups, against the rules in exact fractions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from builders import invoice_rows, receipt_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edimatch import rules as R
from edimatch.operators import findings as FF

AS_OF = dt.date(2020, 2, 2)
DATES = [dt.date(2020, 1, 20), dt.date(2020, 2, 1)]
PRICES = ["0", "1.5", "2", "3.09", "100", "103"]


def _cents(x: Fraction) -> Decimal:
    return (Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _expected(lines, receipts):
    inv = defaultdict(list)
    for sku, date, q, p in lines:
        inv[(sku, date)].append((q, Fraction(p)))
    rec = defaultdict(list)
    for status, sku, u, q, got, rem, p in receipts:
        rec[(status, sku)].append((u, q, got, rem, Fraction(p)))
    out = Counter()
    for (sku, date), rows in inv.items():
        iq = sum(q for q, _ in rows)
        ip = sum(p for _, p in rows) / len(rows)
        it = _cents(sum(q * p for q, p in rows))
        n = len(rows)
        partners = [(k, v) for k, v in rec.items() if k[1] == sku or k[1] == "Deleted"]
        for key, group in partners or [(None, None)]:
            if key is None:
                g = date < AS_OF - dt.timedelta(days=1)
                label = R.NOT_FOUND if g else None
                if label:
                    out[(sku, date, None, None, label)] += 1
                continue
            status, po_sku = key
            u = max(x[0] for x in group)
            oq = sum(x[1] for x in group)
            rev = sum(x[2] + x[3] for x in group)
            rem = sum(x[3] for x in group)
            rp = sum(x[4] for x in group) / len(group)
            cancelled = status == "Cancelled" and it != 0
            balanced = iq == rev * u
            g3 = balanced and ip != 0 and abs((rp - ip * u) / ip) >= Fraction(3, 100)
            passes = iq != rev * u or (balanced and oq * u != iq) or g3 or cancelled
            if not passes:
                continue
            r5 = ip * iq != 0 and abs((rp * oq - ip * iq) / (ip * iq)) >= Fraction(3, 100)
            if cancelled:
                label = R.CANCELLED_WITH_INVOICE
            elif n > 1:
                label = R.DUPLICATE_PO
            elif oq * u != iq and rev * rp != Fraction(it):
                label = R.SHORTAGE if iq < oq * u else R.OVERAGE
            elif r5:
                label = R.PRICE_DIFFERENCE
            elif rev == oq and iq == oq and rem < 0:
                label = R.NEGATIVE_REMAINING
            elif po_sku == "Deleted":
                label = R.DELETED_SKU
            else:
                continue
            out[(sku, date, status, po_sku, label)] += 1
    return out


line = st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(DATES), st.integers(0, 12), st.sampled_from(PRICES))
receipt = st.tuples(
    st.sampled_from(["Open", "Cancelled"]),
    st.sampled_from(["A", "B", "Deleted"]),
    st.sampled_from([1, 6]),
    st.integers(0, 12),
    st.integers(0, 12),
    st.integers(-2, 2),
    st.sampled_from(PRICES),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=5), st.lists(receipt, max_size=4))
def test_labels_match_exact_rules(spark, lines, receipts):
    inv_df = invoice_rows(spark, [dict(sku=s, date=d, quantity=q, unit_price=p) for s, d, q, p in lines])
    rec_df = receipt_rows(
        spark,
        [
            dict(status=st_, sku=s, uom_quantity=u, quantity=q, received=g, remaining=r, unit_price=p, date=DATES[0])
            for st_, s, u, q, g, r, p in receipts
        ],
    )
    got = Counter(
        (r.sku, r.edi_date, r.status, None if r.status is None else r.po_sku, r.finding)
        for r in FF.labelled_pairs(inv_df, rec_df, AS_OF, "month_end")
        .selectExpr("sku", "date AS edi_date", "po_status AS status", "po_sku", "finding")
        .collect()
    )
    assert got == _expected(lines, receipts)
