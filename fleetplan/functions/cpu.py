"""CPU speed text to whole megahertz."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetplan.config import CPU_SPEED_RECODES

# A plain decimal number with optional sign and fraction, spaces allowed
# around it; group 1 is the signed integer part.
PLAIN_NUMBER = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"


def cpu_speed_mhz(c: Column | str, recodes: dict[str, int] | None = None) -> Column:
    """Megahertz for a CPU speed text, or NULL when it cannot be read.

    Known spellings are recoded exactly and case-sensitively; otherwise a
    plain decimal number gives its integer part ('2400.0' is 2400). Anything
    else ('2.60GHz', '2,40 GHz', 'n/a', '') is NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    recodes = CPU_SPEED_RECODES if recodes is None else recodes
    number = F.regexp_extract(c, PLAIN_NUMBER, 1)
    parsed = F.when(c.rlike(PLAIN_NUMBER), number.try_cast("bigint"))
    out = parsed
    for text, mhz in reversed(list(recodes.items())):
        out = F.when(c == F.lit(text), F.lit(mhz).cast("bigint")).otherwise(out)
    return out
