"""Box-office amounts: texts such as "$1,234,567" to exact money values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"
# What is left after removing "$" and "," must be a plain decimal numeral.
PLAIN_NUMERAL = r"^[+-]?[0-9]+([.][0-9]+)?$"


def box_office_amount(text: Column) -> Column:
    """Remove "$" and ",", then read a plain numeral rounded half away from zero to
    cents; null for anything else ("N/A", "£5,000", "") or more than 18 integer digits."""
    stripped = F.translate(text, "$,", "")
    return F.when(stripped.rlike(PLAIN_NUMERAL), stripped.try_cast(MONEY_TYPE))
