"""Session dates.

Feeds deliver the session date as text. Only a strict ISO calendar date is
accepted: exactly ``yyyy-MM-dd``, a real day of the calendar, no white space.
Anything else (``N/A``, ``2019/03/04``, ``20190304``, `` 2019-03-04``,
``2019-02-30``, empty text) becomes NULL instead of failing the job, which is
what an ANSI-mode ``to_date`` would do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "yyyy-MM-dd"
# Shape check done before parsing: four digits, dash, two digits, dash, two digits.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_bar_date(col: Column | str) -> Column:
    """Strictly parse ISO text into a DateType column; junk gives NULL.

    Once the text has the exact ``dddd-dd-dd`` shape, Spark's own string-to-date
    cast reads it (it checks the calendar, so ``2019-02-30`` fails and
    ``try_cast`` turns that into NULL). The cast avoids a pattern formatter
    per row, which costs several times more.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def date_text(col: Column | str) -> Column:
    """Render a date as ``yyyy-MM-dd`` text (NULL stays NULL), e.g. for a JDBC sink."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, ISO_DATE_PATTERN)
