"""Dataset-wide defaults used by reports that take a reporting date."""

from datetime import date, datetime

# The hospital extract covers 2023-01-01 .. 2026-12-31 and was cut on
# 2026-06-30: reports "as of" a date default to that cut.
SPAN_START = date(2023, 1, 1)
DATA_CUT = date(2026, 6, 30)
DATA_CUT_TS = datetime(2026, 6, 30, 0, 0, 0)


def wall_clock(ts):
    """A timestamp literal without time zone, independent of driver and session zones."""
    from pyspark.sql import functions as F
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
