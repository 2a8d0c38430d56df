"""Small value checks used by the ledger audits and stock reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price or carat counts when, after trimming spaces, it is an optional sign,
# digits, and optionally '.' and digits.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def is_decimal_text(text: Column) -> Column:
    """True when the text is a plain decimal number (spaces around allowed)."""
    return F.coalesce(F.trim(text).rlike(_DECIMAL_TEXT), F.lit(False))


def number_value(text: Column) -> Column:
    """The value of a plain decimal text as a double, null otherwise."""
    return F.when(is_decimal_text(text), F.trim(text).try_cast("double"))


def cents_value(text: Column) -> Column:
    """The value of a plain decimal text in whole cents, null otherwise.

    Amounts of up to 20 digits before the point are rounded from 18 decimals,
    larger ones from 2.
    """
    exact = F.coalesce(F.round(F.trim(text).try_cast("decimal(38,18)"), 2), F.trim(text).try_cast("decimal(38,2)"))
    return F.when(is_decimal_text(text), (exact.cast("decimal(36,2)") * 100).cast("decimal(38,0)"))


def digits_only(text: Column) -> Column:
    """True when the text is one or more decimal digits and nothing else."""
    return F.coalesce(text.rlike(r"^[0-9]+$"), F.lit(False))


def normalise_message(message: Column) -> Column:
    """Ledger messages read back null or only white space are the empty message."""
    return F.when(message.isNull() | message.rlike(r"^\s*$"), F.lit("")).otherwise(message)
