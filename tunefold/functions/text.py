"""Text cleaning applied to every string before it is archived."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (the JVM notion of what to trim).
EDGE_CONTROL = "".join(map(chr, range(0x21)))


def trim_control(col: Column | str) -> Column:
    """Strip outer characters with code points up to U+0020; inner ones stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(EDGE_CONTROL))


def clean_text(col: Column | str) -> Column:
    """NULL to empty, trim outer control characters, ``"`` to ``'`` and ``|`` to ``:``.

    Idempotent, and the result never holds a pipe or a double quote, so it can
    be written into pipe-delimited, double-quoted archive lines.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(trim_control(F.coalesce(c, F.lit(""))), '"|', "':")



def single_line(col: Column) -> Column:
    """Replace inner carriage returns and line feeds by a space."""
    return F.regexp_replace(col, "[\r\n]", " ")


INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def instant(col: Column) -> Column:
    """A full ISO-8601 instant as a timestamp, NULL for any other text.

    The cast alone would also take a bare year or a time of today.
    """
    return F.when(col.rlike(INSTANT), col.try_cast("timestamp"))
