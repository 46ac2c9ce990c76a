"""Text and time conversions used at the edges of the pipeline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .scoring import col_of

WHOLE_SECONDS = "yyyy-MM-dd HH:mm:ss"


def parse_timestamp(text) -> Column:
    """Text to timestamp, with or without fractional seconds ('2026-04-01
    10:00:00' or '2026-04-01 10:00:00.123456'); unparseable text gives NULL."""
    t = col_of(text)
    return F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")),
                      F.try_to_timestamp(t, F.lit(WHOLE_SECONDS)),
                      F.try_to_timestamp(t))


def format_timestamp(ts) -> Column:
    """Timestamp to whole-second text, as the live JSON records carry it."""
    return F.date_format(col_of(ts), WHOLE_SECONDS)


def format_ids(number, prefix: str, width: int) -> Column:
    """Numeric key to a prefixed, zero-padded id ('T' + 6 digits gives
    T000042); longer numbers keep all their digits (unlike lpad, which would
    cut them)."""
    return F.format_string(f"{prefix}%0{width}d", col_of(number).cast("long"))
