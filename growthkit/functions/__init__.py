"""Column expressions shared by the analyses (all native Spark expressions)."""

from growthkit.functions.dates import (
    day_first_norm,
    day_first_date,
    month_start,
    calendar_month_offset,
    week_monday,
    epoch_micros_to_ts,
)
from growthkit.functions.numeric import (
    clamp,
    safe_ratio,
    int_div,
    round_ratio_half_up,
    round_half_even,
    points,
    erfc,
    two_sided_p,
)
from growthkit.functions.arrays import first_param, param_int, item_has_real_name

__all__ = [
    "day_first_norm",
    "day_first_date",
    "month_start",
    "calendar_month_offset",
    "week_monday",
    "epoch_micros_to_ts",
    "clamp",
    "safe_ratio",
    "int_div",
    "round_ratio_half_up",
    "round_half_even",
    "points",
    "erfc",
    "two_sided_p",
    "first_param",
    "param_int",
    "item_has_real_name",
]
