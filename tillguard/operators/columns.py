"""Column conforming: select an ordered column list, filling columns a
table lacks with zeros (and saying which), so writers always produce the
same layout."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def conform_columns(df: DataFrame, columns: Sequence[str], fill=0) -> DataFrame:
    """``df`` with exactly ``columns`` in that order; a missing column becomes
    the constant ``fill`` and is reported with a warning."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        log.warning("filling missing columns with %r: %s", fill, ", ".join(missing))
    return df.select(*[F.col(c) if c in present else F.lit(fill).alias(c) for c in columns])
