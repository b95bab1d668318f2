"""Java's ``String.hashCode`` as a Spark column expression.

Id-based graph programs identify a vertex by the 32-bit hash of its name:
``h = 31*h + u`` over the UTF-16 code units ``u``, wrapping at 2^32, read as
a signed value.  The units come from the UTF-16BE encoding, four hex digits
each; the fold runs in ``long`` modulo 2^32 so ANSI overflow checks never
fire.  This is a built-in expression, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(col: str | Column) -> Column:
    """Signed 32-bit Java string hash of ``col``, as ``bigint``."""
    c = F.col(col) if isinstance(col, str) else col
    units = F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("long"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("long"), F.lit(_TWO_32)),
    )
    return F.when(folded >= _TWO_31, folded - _TWO_32).otherwise(folded).cast("long")
