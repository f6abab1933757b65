"""Queries checked against brute-force versions computed in the test."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

from edimatch.operators import clusters, profiling, sketches
from edimatch.operators import findings as FF
from edimatch.rules import PRICE_DIFFERENCE
from edimatch.sources.tables import Tables

H = "BIG*20261201*{inv}**{po}***DI~IT1*1*1*EA*1**VP*A~PID*F****X~"


def _brute_clusters(rows, header_of):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(set)
    for name, text in rows:
        norm = (text[1:] if text.startswith("\ufeff") else text).replace("\r", "").replace("\n", "")
        if norm:
            by_key[("T", norm)].add(name)
        h = header_of.get(text)
        if h:
            by_key[("H", h)].add(name)
    for names in by_key.values():
        first = min(names)
        for n in names:
            union(first, n)
    groups = defaultdict(set)
    for name, _ in rows:
        groups[find(name)].add(name)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}


def test_clusters_follow_chains(spark):
    # Made-up inbox rows: a copy chain a-b (same text), b-c (same invoice, new text),
    # d alone, two empty files that must not link, and a name with two rows.
    a = H.format(inv="INV1", po="PO1")
    c = H.format(inv="INV1", po="PO1").replace("*X~", "*Y~")
    rows = [
        ("810_a.txt", a),
        ("810_b_R.txt", "\ufeff" + a.replace("~", "~\r\n")),
        ("810_c.txt", c),
        ("810_d.txt", H.format(inv="INV9", po="PO9")),
        ("810_e.txt", ""),
        ("810_f.txt", ""),
        ("810_g.txt", "ST*997~"),
        ("810_g.txt", H.format(inv="INV5", po="PO5")),
        ("997_h.txt", H.format(inv="INV5", po="PO5")),
    ]
    header_of = {a: ("PO1", "INV1"), c: ("PO1", "INV1"), "\ufeff" + a.replace("~", "~\r\n"): ("PO1", "INV1"),
                 H.format(inv="INV9", po="PO9"): ("PO9", "INV9"), H.format(inv="INV5", po="PO5"): ("PO5", "INV5")}
    df = spark.createDataFrame(
        [(n, t, dt.datetime(2026, 12, 1)) for n, t in rows], "filename string, text string, arrived_at timestamp"
    )
    got = {r.filename: (r.cluster, r.names) for r in clusters.duplicate_document_clusters(df).collect()}
    assert got == _brute_clusters(rows, header_of)
    assert got["810_c.txt"] == ("810_a.txt", 3)


def test_approx_distinct_within_bounds(spark, sf01):
    inbox = Tables(spark, sf01).edi_inbox()
    got = {r.day: r.files for r in sketches.approx_distinct_files_per_day(inbox).collect()}
    exact = defaultdict(set)
    for r in inbox.select("filename", "arrived_at").collect():
        exact[r.arrived_at.astimezone(dt.timezone.utc).date() if r.arrived_at.tzinfo else r.arrived_at.date()].add(r.filename)
    assert set(got) == set(exact)
    for day, names in exact.items():
        n = len(names)
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= math.ceil(0.05 * n)


def test_heavy_hitters_match_exact_counts(spark, sf01):
    lines = Tables(spark, sf01).invoice_lines()
    counts = Counter(r.po_number for r in lines.select("po_number").collect())
    total = sum(counts.values())
    got = {r.po_number: r.lines for r in sketches.heavy_hitters(lines).collect()}
    assert set(got) == {po for po, c in counts.items() if c >= 0.01 * total}
    assert all(got[po] == counts[po] for po in got)


def test_quantiles_within_rank_tolerance(spark, sf01):
    t = Tables(spark, sf01)
    found = FF.findings(t.invoice_lines(), t.receipts(), "2026-12-24", "month_end")
    values = defaultdict(list)
    for r in found.select("finding", "diff_pct").collect():
        if r.diff_pct is not None:
            values[r.finding].append(r.diff_pct)
    got = {r.finding: r for r in profiling.diff_pct_quantiles(found).collect()}
    assert set(got) == set(values)
    for label, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[label].n == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[label].p50), (0.9, got[label].p90), (0.99, got[label].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_supplier_summary_matches_brute_force(spark, sf001):
    import re

    t = Tables(spark, sf001)
    lines, receipts = t.invoice_lines(), t.receipts()
    as_of = dt.date(2026, 12, 24)
    found = FF.findings_without_files(lines, receipts, as_of, "month_end")
    got = {(r.sender, r.finding): (r.findings, r.pos) for r in profiling.supplier_findings_summary(found, lines, as_of).collect()}
    senders = defaultdict(set)
    for r in lines.collect():
        if r.doc_type == "DI" and r.po_number.lower() != "christmas" and r.sku != "0" and r.date >= dt.date(2026, 11, 1):
            m = re.match(r"^810_([^_]+)_", r.filename)
            senders[(r.po_number, r.sku, r.date, r.measure_unit)].add(m.group(1) if m else None)
    want_n, want_pos = Counter(), defaultdict(set)
    for f in found.collect():
        for s in senders[(f.po_number, f.sku, f.edi_date, f.edi_measure_unit)]:
            want_n[(s, f.finding)] += 1
            want_pos[(s, f.finding)].add(f.po_number)
    assert got == {k: (n, len(want_pos[k])) for k, n in want_n.items()}


def test_price_differences_are_counted_and_summed_by_sku(spark):
    rows = [
        ("A", "P1", PRICE_DIFFERENCE, Decimal("1.50")), ("A", "P1", PRICE_DIFFERENCE, Decimal("-4.25")),
        ("A", "P2", PRICE_DIFFERENCE, None), ("A", "P3", "another label", Decimal("9.00")), ("B", "P1", PRICE_DIFFERENCE, Decimal("2.00")),
    ]
    found = spark.createDataFrame(rows, "sku string, po_number string, finding string, diff decimal(18,2)")
    assert sorted(tuple(r) for r in profiling.price_difference_by_sku(found).collect()) == [
        ("A", 3, 2, Decimal("-2.75")), ("B", 1, 1, Decimal("2.00"))
    ]
