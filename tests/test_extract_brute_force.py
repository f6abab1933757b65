"""Extraction over the whole inbox table checked against a plain-Python version."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest

from edimatch.operators import extract
from edimatch.sources import inbox
from edimatch.sources.tables import Tables


def _date(s):
    if not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y%m%d").date()
    except ValueError:
        return None


def _extract(name, text):
    """Rejects and lines of one document, following the extraction rules."""
    segs = text.replace("\r", "").replace("\n", "").split("~")
    els = [s.split("*") for s in segs]
    bigs = [i for i, e in enumerate(els) if e[0] == "BIG"]
    if not bigs:
        return [(name, None, "NO_HEADER", None)], []
    h = bigs[-1]
    rejects = [(name, b, "SUPERSEDED_HEADER", segs[b]) for b in bigs[:-1]]
    he = els[h]
    if len(he) < 8 or _date(he[1]) is None:
        return rejects + [(name, h, "BAD_HEADER", segs[h])], []
    lines, bad = [], False
    for i in range(h + 1, len(els)):
        e = els[i]
        if e[0] != "IT1":
            continue
        nxt = els[i + 1] if i + 1 < len(els) else None
        ok = (
            len(e) >= 8
            and re.fullmatch(r"[+-]?[0-9]+", e[2]) is not None
            and -(2**31) <= int(e[2]) < 2**31
            and (e[4] == "" or re.fullmatch(r"[+-]?(?=\.?[0-9])[0-9]*\.?[0-9]*", e[4]) is not None)
            and nxt is not None
            and len(nxt) >= 6
        )
        if not ok:
            rejects.append((name, i, "BAD_ITEM", segs[i]))
            bad = True
            continue
        q = int(e[2])
        p = Decimal(e[4] or "0").quantize(Decimal("0.0001"), ROUND_HALF_UP)
        total = (q * p).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        lines.append((name, he[4], he[2], _date(he[1]), he[7], q, p, total, nxt[5].replace("'", ""), e[7], e[3]))
    return rejects, ([] if bad else lines)


def _documents(rows):
    latest = {}
    for name, text, at in rows:
        if not (name.startswith("810_") and name.endswith(".txt")):
            continue
        key = (at, text)
        if name not in latest or key > latest[name]:
            latest[name] = key
    return {n: (t[1:] if t.startswith("\ufeff") else t) for n, (_, t) in latest.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extraction_matches_plain_python(spark, data_root, folder):
    raw = Tables(spark, f"{data_root}/{folder}").edi_inbox()
    docs_py = _documents([(r.filename, r.text, r.arrived_at) for r in raw.collect()])
    want_rejects, want_lines = Counter(), Counter()
    for name, text in docs_py.items():
        rej, lines = _extract(name, text)
        want_rejects.update(rej)
        want_lines.update(lines)
    docs = inbox.documents(raw)
    assert {r.filename: r.text for r in docs.collect()} == docs_py
    got_rejects = Counter(tuple(r) for r in extract.rejects(docs).collect())
    got_lines = Counter(tuple(r) for r in extract.invoice_lines(docs).collect())
    assert got_rejects == want_rejects
    assert got_lines == want_lines
    assert sum(want_lines.values()) > 0 and sum(want_rejects.values()) > 0
