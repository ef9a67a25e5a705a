"""Point-in-time lookup into a type 2 (versioned) dimension.

Each version of a member is valid on ``[valid_from, valid_to)`` (``valid_to`` NULL
for the current version), and the intervals of one member do not overlap.  A
fact row therefore matches at most one version with an equi-join on the
member's natural key plus a range condition on the event time -- no window over
all rows of a member, and no pairs beyond the member's versions.  A hot member
only makes one join partition large, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprep.operators.lookup import BROADCAST_MAX_ROWS, spread_nulls


def asof_version(
    fact: DataFrame,
    fact_member: str,
    fact_time: str,
    history: DataFrame,
    member: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    prefix: str = "v_",
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join each fact row to the version valid at ``fact_time``.

    The version's columns arrive prefixed with ``prefix``; they are NULL when the
    member or time is NULL, the member is unknown, or the time precedes its first
    version.
    """
    hist = history.select([F.col(c).alias(prefix + c) for c in history.columns])
    if broadcast is None:
        broadcast = hist.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    member_key = F.col(fact_member)
    if broadcast:
        hist = F.broadcast(hist)
    elif dict(fact.dtypes)[fact_member] == "string":
        member_key = spread_nulls(F.col(fact_member), fact.columns)
    t = F.col(fact_time)
    cond = (
        (member_key == F.col(prefix + member))
        & (F.col(prefix + valid_from) <= t)
        & (F.col(prefix + valid_to).isNull() | (t < F.col(prefix + valid_to)))
    )
    return fact.join(hist, cond, "left")
