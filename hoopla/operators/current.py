"""Current rows of the stored fact table.

Loads append: a reload of a season writes its rows again with a later
``loaded_at``, and a double append leaves exact copies.  The current version
of a payload record (season, source_ordinal) is its row with the greatest
``loaded_at``; copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ["season", "source_ordinal"]


def current_rows(facts: DataFrame, key: list[str] | None = None, version: str = "loaded_at") -> DataFrame:
    """Keep, per record key, the row with the greatest ``version``.

    One grouped aggregation: ``max(struct(version, ...))`` picks the whole
    latest row, so values of different versions never mix, ties between
    exact copies are harmless, and the partial aggregate collapses copies
    and superseded versions before the shuffle.  The key is near-unique, so
    no task receives a hot group.
    """
    key = key or RECORD_KEY
    others = [c for c in facts.columns if c not in key and c != version]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_row")
    out = facts.groupBy(*key).agg(latest)
    return out.select(*[F.col(k) for k in key], F.col("_row." + version).alias(version),
                      *[F.col("_row." + c).alias(c) for c in others]).select(*facts.columns)
