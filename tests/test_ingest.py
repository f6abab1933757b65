"""Batch ingestion: name-based idempotency, whole-file loading, rejects, archive."""

from __future__ import annotations

import os
from edimatch.plans import runs
from edimatch.sources import inbox

H = "BIG*20261201*INV1**4500000001***DI~"
# Inbox files made up for the tests.
GOOD = f"ISA*00~{H}IT1*1*2*EA*3.5**VP*A~PID*F****Cap~IT1*2*1*EA*1**VP*B~PID*F****Pin~SE*1~"
BAD = f"{H}IT1*1*2.5*EA*3.5**VP*A~PID*F****Cap~"
EMPTY_INVOICE = f"{H}SE*1~"
ACK = "ISA*00~ST*997*0001~SE*1~"


def _docs(spark, items):
    return spark.createDataFrame(items, "filename string, text string")


def test_folder_names_are_decoded(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "inbox")
    os.makedirs(folder)
    names = ["810_a b.txt", "810_a+b.txt", "810_100%_c.txt", "810_ñ.txt"]
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(GOOD)
    got = sorted(r.filename for r in inbox.read_inbox_folder(spark, folder).collect())
    assert got == sorted(names)
