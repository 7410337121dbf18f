"""Activity bitmasks: 32 days in the low bits of a non-negative long, latest day leftmost."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    conv,
    datediff,
    getbit,
    least,
    lit,
    lpad,
    sequence,
    transform,
    when,
)

MASK_WIDTH = 32


def power_of_two(exponent: Column) -> Column:
    """Return ``2 ** exponent`` as an exact long, for exponents from 0 to 62."""
    return call_function("shiftleft", lit(1).cast("long"), exponent)


def dates_to_mask(dates: Column, end_date: Column, days: int = MASK_WIDTH) -> Column:
    """Encode ``dates`` as a bitmask over the window of ``days`` days ending on ``end_date``."""
    if not 0 <= days <= MASK_WIDTH:
        raise ValueError(f"a mask holds at most {MASK_WIDTH} days, not {days}")

    def set_day_bit(mask: Column, day: Column) -> Column:
        days_ago = datediff(end_date, day)
        updated_mask = mask.bitwiseOR(power_of_two(MASK_WIDTH - 1 - days_ago))
        return when(days_ago.between(0, days - 1), updated_mask).otherwise(mask)

    return aggregate(dates, lit(0).cast("long"), set_day_bit)


def shift_mask(mask: Column, days: Column) -> Column:
    """Advance the mask by ``days`` days, shifting out the oldest bits on the right."""
    return call_function("shiftright", mask, least(days, lit(MASK_WIDTH)))


def match_day_pattern(mask: Column, pattern: str) -> Column:
    """Return the bitwise AND of ``mask`` and ``pattern``, a 32-digit binary string."""
    if len(pattern) != MASK_WIDTH or set(pattern) - {"0", "1"}:
        raise ValueError(
            f"a pattern has {MASK_WIDTH} binary digits, unlike {pattern!r}"
        )
    return mask.bitwiseAND(text_to_mask(lit(pattern)))


def count_active_days(mask: Column, days: int, skip: int = 0) -> Column:
    """Count active days in a window of ``days`` days, after skipping the latest ``skip`` days."""
    return bit_count(
        match_day_pattern(mask, ("0" * skip + "1" * days).ljust(MASK_WIDTH, "0"))
    )


def mask_to_flags(mask: Column, days: int) -> Column:
    """Return the latest ``days`` bits as an array of 0.0 and 1.0, latest first."""
    positions = sequence(lit(MASK_WIDTH - 1), lit(MASK_WIDTH - days))
    return transform(positions, lambda position: getbit(mask, position).cast("double"))


def mask_to_text(mask: Column) -> Column:
    """Format the mask as a 32-digit binary string."""
    return lpad(F.bin(mask), MASK_WIDTH, "0")


def text_to_mask(digits: Column) -> Column:
    """Parse a binary string, such as a day pattern, into a mask."""
    return conv(digits, 2, 10).cast("long")
