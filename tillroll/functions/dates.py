"""Strict parsing of the exports' M/d/yyyy date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digit month and day, four digit year, nothing else (no spaces).
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy(col: Column | str) -> Column:
    """Date from exact ``M/d/yyyy`` text naming a real calendar day, else NULL.

    Never fails: ``2/30/2021``, ``2021-05-14``, ``5/14/21``, `` 5/14/2021`` and ``n/a``
    all give NULL.  The pattern guard keeps the parser from accepting padded or
    longer inputs; ``try_to_date`` rejects impossible days.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy")).cast("date")
