"""Column expressions: distances and kernels, text and time parsing, seeded draws."""

from quarry.functions.geo import (geodesic_miles, local_miles, smooth_kernel, step_kernel,
                                  within_miles)
from quarry.functions.hashing import seeded_order, seeded_uniform
from quarry.functions.parsing import (clean_text, display_title, minutes_between, money,
                                      timestamp_from_us_date_time, title_from_path,
                                      weekday_monday0)

__all__ = [
    "geodesic_miles", "local_miles", "smooth_kernel", "step_kernel", "within_miles",
    "seeded_order", "seeded_uniform", "clean_text", "display_title", "minutes_between",
    "money", "timestamp_from_us_date_time", "weekday_monday0",
]
