"""File-name globs as column predicates."""

from __future__ import annotations

import re

from pyspark.sql import Column


def glob_regex(glob: str) -> str:
    """Java regex for a file-name glob: ``*`` any run, ``?`` one character.

    Matching is case-sensitive and covers the whole name.
    """
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return r"(?s)\A" + "".join(out) + r"\z"


def matches_glob(name: Column, glob: str) -> Column:
    """True when ``name`` matches ``glob`` exactly."""
    return name.rlike(glob_regex(glob))
