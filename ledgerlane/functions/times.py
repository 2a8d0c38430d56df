"""Ledger time texts: ``dd/MM/yyyy HH:mm:ss`` in UTC, whatever the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LEDGER_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
_LEDGER_TIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):([0-5]\d):([0-5]\d)$"


def _utc_wall(ts: Column) -> Column:
    """The UTC date and time as ``TIMESTAMP_NTZ``, counted from the epoch.

    Converting the session's wall time instead would be ambiguous in the hour
    that a clock change repeats.
    """
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    seconds = (F.pmod(micros, day) / F.lit(1_000_000)).cast("decimal(18,6)")
    days = ((micros - F.pmod(micros, day)) / day).cast("int")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds)


def format_ledger_time(ts: Column) -> Column:
    """Format a timestamp as the ledger's day-first text, in UTC."""
    return F.date_format(_utc_wall(ts), LEDGER_TIME_FORMAT)


def parse_ledger_time(text: Column) -> Column:
    """Read a ledger time text as a UTC timestamp; null unless it is a real date and time."""
    parts = [F.regexp_extract(text, _LEDGER_TIME_PATTERN, i) for i in range(1, 7)]
    day, month, year, hour, minute, second = [p.cast("int") for p in parts]
    return F.when(
        text.rlike(_LEDGER_TIME_PATTERN),
        F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC")),
    )


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(F.to_date(_utc_wall(ts)), "month")
