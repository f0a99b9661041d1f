"""IP address arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A[+-]?[0-9]+\z"


def ip_number(ip: Column | str) -> Column:
    """Fold a dotted address into a 64-bit number.

    Starting from 0, each '.'-separated part read as a decimal number is
    OR-ed in after shifting the total left by 8 bits.  Parts are not
    range-checked and any number of parts is allowed: ``'1.2'`` gives 258 and
    ``'010.001.002.003'`` equals ``'10.1.2.3'``.  A part that is not a
    decimal number fails the job; a null address gives null.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip

    def part_value(part: Column) -> Column:
        value = F.when(part.rlike(_DECIMAL), part.try_cast("long"))
        return F.coalesce(value, F.raise_error(F.concat(F.lit("not a decimal address part: '"), part, F.lit("'"))))

    return F.aggregate(
        F.split(ip, r"\.", -1),
        F.lit(0).cast("long"),
        lambda acc, part: F.shiftleft(acc, 8).bitwiseOR(part_value(part)),
    )


def ip_bucket(ip_num: Column | str, bucket_bits: int) -> Column:
    """The fixed-width block an IP number falls in: ``ip_num >> bucket_bits``."""
    ip_num = F.col(ip_num) if isinstance(ip_num, str) else ip_num
    return F.shiftright(ip_num, bucket_bits)


def is_ipv4(ip: Column | str) -> Column:
    """Whether a text is four '.'-separated decimal numbers from 0 to 255, leading zeros allowed."""
    ip = F.col(ip) if isinstance(ip, str) else ip
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return ip.rlike(rf"\A{part}(\.{part}){{3}}\z")
