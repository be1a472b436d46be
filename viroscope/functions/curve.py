"""A key that keeps rows together which are near each other in several columns at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def curve_key(cells: list[Column], bits: int) -> Column:
    """Interleave the lowest ``bits`` bits of whole numbers, the first column's bit leading.

    Rows in a range of this key lie in a few rectangles of the columns' space (a Z-order curve).
    """
    if bits * len(cells) > 63:
        raise ValueError("the key has room for 63 bits")
    parts = [F.shiftleft(F.shiftright(cell.cast("bigint"), bit).bitwiseAND(F.lit(1)), bit * len(cells) + len(cells) - 1 - i)
             for i, cell in enumerate(cells) for bit in range(bits)]
    return reduce(Column.bitwiseOR, parts)
