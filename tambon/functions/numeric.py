"""Exact rounding of ratios for decimal report columns.

Report columns such as a mean score at two places or a share at four are
defined as the true ratio rounded half up. Averaging into a double (or a
decimal with a few guard digits) and casting can round a value that lies
just below a tie the wrong way, so the ratio is rounded from its integer
numerator and denominator instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: Column, scale: int, precision: int) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as
    decimal(precision, scale); null when den is 0 or null."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    two_p = F.lit(2 * 10**scale).cast("decimal(38,0)")
    doubled, twice = F.abs(n) * two_p + d, F.lit(2).cast("decimal(38,0)") * d
    q = F.floor((doubled - doubled % twice) / twice)  # an exact quotient, so nothing is rounded before
    signed = F.when(n < 0, -q).otherwise(q)
    value = signed.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")
    return F.when(d != 0, value.cast(f"decimal({precision},{scale})"))
