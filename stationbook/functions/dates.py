"""Date and time expressions that do not depend on the session's time zone or parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationbook.functions.bits import shift_left

# Histories are bucketed into blocks of this many days, which also caps a station's rows per block.
BLOCK_DAYS = 1024
# Block size at which a set of days fits in one bigint bitmask.
MASK_DAYS = 64

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date in the years 1 to 9999, returning null otherwise.

    A plain cast would also accept whitespace, a sign, a time of day and single-digit months.
    Checking the length and the positions of both dashes and the last digit rules those out, and is
    much cheaper than a regular expression.
    """
    matches_format = (
        (F.octet_length(text) == len("yyyy-MM-dd"))
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
        & text.substr(10, 1).between("0", "9")
    )
    return F.when(matches_format & (text >= "0001"), text.try_cast("date"))


def day_block(day: Column, block_days: int = BLOCK_DAYS) -> Column:
    """Return the index of the block of ``block_days`` consecutive days that contains ``day``."""
    return F.floor(F.unix_date(day) / block_days).cast("int")


def day_mask(day: Column) -> Column:
    """Aggregate a block of ``MASK_DAYS`` days into a bitmask with one bit set per day present."""
    return F.bit_or(shift_left(F.lit(1), F.pmod(F.unix_date(day), MASK_DAYS)))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (_floor_micros(timestamp, _DAY_MICROS) / _DAY_MICROS).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(timestamp, _HOUR_MICROS))


def _floor_micros(timestamp: Column, unit_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(unit_micros))
