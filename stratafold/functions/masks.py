"""Activity bitmasks: a month of active days in 32 bits, with the latest day in the highest bit."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lpad, shiftleft

MASK_BITS = 32
MASK_DAYS = 31


def activity_mask(dates_col: str, as_of_col: str) -> Column:
    """Set bit 31 - age for each date in `dates_col` that is 0 to 30 days before `as_of_col`."""
    age = f"datediff(`{as_of_col}`, active)"
    bit = f"if({age} BETWEEN 0 AND {MASK_DAYS - 1}, shiftleft(1L, {MASK_BITS - 1} - {age}), 0L)"
    return expr(f"aggregate(`{dates_col}`, 0L, (mask, active) -> mask | {bit})")


def shift_mask_to_previous_day(mask: Column) -> Column:
    """Shift a mask left by one bit, dropping its as-of date so it starts on the previous day."""
    return shiftleft(mask, 1).bitwiseAND((1 << MASK_BITS) - 1)


def to_bit_string(mask: Column) -> Column:
    """Format a mask as a 32-character binary string, most significant bit first."""
    return lpad(F.bin(mask), MASK_BITS, "0")


def active_within(mask: Column, days: int, skip: int = 0) -> Column:
    """Check for activity in the `days`-day window ending `skip` days before the mask's date."""
    return mask.bitwiseAND(((1 << days) - 1) << (MASK_BITS - skip - days)) != 0
