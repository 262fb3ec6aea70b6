"""Area-name clean-up.

Published load and telemetry carry dirty copies of each grid area's name:
outer spaces, a leading tab, a trailing no-break space, lower case, or spaces
around the hyphen.  ``canonical_area`` maps every such copy back to the
reference spelling; ``trim_spaces`` is the narrower strip of U+0020 only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space that dirty copies carry: space, tab and no-break space.
_OUTER_BLANKS = "^[ \\t\u00a0]+|[ \\t\u00a0]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs, no-break spaces and case stay."""
    return F.trim(_col(c), F.lit(" "))


def canonical_area(c: str | Column) -> Column:
    """Canonical area name: outer blanks removed, upper case, ' - ' written '-'.

    Null stays null.  The result is idempotent.
    """
    stripped = F.regexp_replace(_col(c), _OUTER_BLANKS, "")
    return F.regexp_replace(F.upper(stripped), " - ", "-")
