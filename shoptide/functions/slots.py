"""Hashing of visitor IDs to bit positions in a fixed-size bitmap."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MAX_ID_LENGTH = len(str(-(2**63)))


@dataclass(frozen=True)
class Bitmap:
    """A bitmap of ``2 ** bits`` slots, indexed by a polynomial hash of an ID's decimal string."""

    bits: int = 29
    multiplier: int = 23

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 48:
            raise ValueError(f"a bitmap takes 1 to 48 bits, got {self.bits}")

    def slot(self, id_column: str = "user_id") -> Column:
        """Compute the slot index by folding ``h * multiplier + character`` over the ID string, modulo the bitmap size.

        The hash is unrolled into a sum with one weight per position to avoid overflow and stay in whole-stage codegen.
        """
        size = 1 << self.bits
        terms = (
            f"ascii(substr(string(`{id_column}`), {-1 - position}, 1)) * {pow(self.multiplier, position, size)}L"
            for position in range(_MAX_ID_LENGTH)
        )
        return expr(f"({' + '.join(terms)}) % {size}L").alias("slot")
