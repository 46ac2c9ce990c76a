"""Plant labelled fraud patterns into any transaction table to back-test a
detector: sweethearting, cash skimming and two kinds of unlabelled outlier.

Rows are picked by seeded hash draws (so picks do not depend on
partitioning) into disjoint sets of exact sizes:

* floor(0.01 n)  sweethearting: weight 500-1,500 g, amount 1-20, label 1;
* floor(0.005 n) skimming: no-sale 1, items 5-19, voids = items - 1 or 2, label 1;
* floor(0.005 n) outliers, label 0: the first half 'bulk_outlier' (items
  300-999, amount 5,000-20,000), the rest 'amount_outlier' (amount
  10,000-50,000).

Amounts and weights are on a whole-cent grid; integer ranges are inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.hashing import cents_between, int_between
from .sampling import floor_fraction, rank_smallest_draws

PATTERNS = ("sweethearting", "skimming", "bulk_outlier", "amount_outlier")


def pattern_sizes(n: int, sweethearting: float = 0.01, skimming: float = 0.005,
                  outliers: float = 0.005) -> dict[str, int]:
    k = floor_fraction(n, outliers)
    return {"sweethearting": floor_fraction(n, sweethearting),
            "skimming": floor_fraction(n, skimming),
            "bulk_outlier": k // 2, "amount_outlier": k - k // 2}


def plant_patterns(df: DataFrame, seed: int = S.SEED, id_columns=None,
                   label: str = "is_fraud") -> DataFrame:
    """Return every row once, with ``planted`` naming the pattern planted
    into it (NULL for untouched rows) and its columns overwritten."""
    sizes: dict[str, int] = {}

    def total(n: int) -> int:
        sizes.update(pattern_sizes(n))
        return sum(sizes.values())

    cols = list(id_columns or df.columns)
    ranked = rank_smallest_draws(df, total, seed, "plant", cols, "_plant_rank")
    r = F.col("_plant_rank")
    edges, acc = {}, 0
    for name in PATTERNS:
        edges[name] = (acc, acc + sizes[name])
        acc += sizes[name]
    planted = F.lit(None).cast("string")
    for name in reversed(PATTERNS):
        lo, hi = edges[name]
        planted = F.when(r.isNotNull() & (r > lo) & (r <= hi), F.lit(name)).otherwise(planted)
    out = ranked.withColumn("planted", planted)
    p = F.col("planted")

    def draw_int(salt, lo, hi):
        return int_between(seed, cols, salt, lo, hi)

    def draw_cents(salt, lo, hi):
        return cents_between(seed, cols, salt, lo, hi)

    items_skim = draw_int("skim_items", 5, 19)
    changes = {
        "weight_variance": F.when(p == "sweethearting", draw_cents("sweet_weight", 500, 1500))
        .otherwise(F.col("weight_variance")),
        "total_amount": F.when(p == "sweethearting", draw_cents("sweet_amount", 1, 20))
        .when(p == "bulk_outlier", draw_cents("bulk_amount", 5000, 20000))
        .when(p == "amount_outlier", draw_cents("big_amount", 10000, 50000))
        .otherwise(F.col("total_amount")),
        "item_count": F.when(p == "skimming", items_skim)
        .when(p == "bulk_outlier", draw_int("bulk_items", 300, 999))
        .otherwise(F.col("item_count")),
        "void_count": F.when(p == "skimming", items_skim - draw_int("skim_gap", 1, 2))
        .otherwise(F.col("void_count")),
        "no_sale_count": F.when(p == "skimming", F.lit(1).cast("long"))
        .otherwise(F.col("no_sale_count")),
        label: F.when(p.isin("sweethearting", "skimming"), F.lit(1))
        .when(p.isin("bulk_outlier", "amount_outlier"), F.lit(0))
        .otherwise(F.col(label)).cast("int"),
    }
    return out.withColumns(changes).drop("_plant_rank")
