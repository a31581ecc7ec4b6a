"""Bitwise operations that accept a column as the shift amount."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_left(value: Column, num_bits: Column) -> Column:
    """Cast ``value`` to bigint and shift it left by ``num_bits``."""
    return F.call_function("shiftleft", value.cast("bigint"), num_bits)


def shift_right(value: Column, num_bits: Column) -> Column:
    """Shift ``value`` right by ``num_bits``."""
    return F.call_function("shiftright", value, num_bits)


def highest_bit(value: Column) -> Column:
    """Return the index of a positive value's highest set bit: floor(log2) with no rounding error."""
    return F.length(F.bin(value)) - 1
