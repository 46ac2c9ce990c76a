"""Mixing sources to target weights.

Tokens are counted per cell (source, language, topic). Iterative proportional
fitting rakes the cells until their marginal shares match the targets, and a
document is kept with its cell's calibrated probability."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table, whole_text

OTHER = "other"
#: Per axis the wanted shares, or a power: then every level found in the input gets a
#: share in proportion to its token total raised to that power.
Targets = Mapping[str, Mapping[str, float] | float]
#: Cells up to which their keep probabilities are sent to every executor.
BROADCAST_CELLS = 1_000_000

#: Characters of scripts without blanks between words: Thai, Lao, Tibetan, Burmese, Khmer, kana, Han.
UNSPACED = r"\x{E00}-\x{FFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
#: What weighs one token: such a character, or up to 16 others of a word.
TOKEN = rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]{{1,16}}+"

#: Plain markers of a text's topic; the first that fits decides.
TOPIC_MARKERS = {
    "legal": ("rights reserved", "licen", "copyright"),
    "technical": ("token =", "password", "http", "()", "{"),
    "contact": ("@", "+1 (", "tel."),
}

#: Shares of tokens wanted by default; levels that are not named count as ``other``.
#: A power below 1 holds large sources back in favour of small ones.
DEFAULT_TARGETS: Targets = {
    "source": 0.7,
    "lang": {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.12, OTHER: 0.01},
    "topic": {"legal": 0.02, "technical": 0.03, "contact": 0.06, "prose": 0.89},
}


def topic(text: Column) -> Column:
    """The topic of a text by its markers; ``prose`` when none fits."""
    body = whole_text(text)
    chosen = F.lit("prose")
    for name, marks in reversed(TOPIC_MARKERS.items()):
        fits = F.lit(False)
        for mark in marks:
            fits = fits | F.contains(body, F.lit(mark))
        chosen = F.when(fits, F.lit(name)).otherwise(chosen)
    return chosen


def token_weight(text: Column) -> Column:
    """About how many tokens a text has, at least one; a weight, not a tokenizer's count."""
    return F.greatest(F.regexp_count(whole_text(text), F.lit(TOKEN)), F.lit(1)).cast("long")


def raked(tokens: np.ndarray, shares: list[np.ndarray], budget: float, rounds: int = 200,
          tolerance: float = 1e-6) -> np.ndarray:
    """Tokens to take from each cell: about ``budget`` in total, with the given
    marginal shares along each axis, and never more than a cell has.

    Levels without tokens lose their share to the others of their axis."""
    take = tokens.astype(float) * min(1.0, budget / max(tokens.sum(), 1))
    for _ in range(rounds):
        before = take.copy()
        for axis, share in enumerate(shares):
            others = tuple(i for i in range(tokens.ndim) if i != axis)
            there, now = tokens.sum(axis=others) > 0, take.sum(axis=others)
            want = np.where(there, share, 0.0)
            want = want / max(want.sum(), 1e-12) * budget
            factor = np.divide(want, now, out=np.zeros_like(want), where=now > 0)
            take = np.minimum(take * factor.reshape([-1 if i == axis else 1 for i in range(tokens.ndim)]), tokens)
        if np.abs(take - before).max() <= tolerance * budget:
            break
    return take


def mixture(docs: DataFrame, targets: Targets = DEFAULT_TARGETS, keep_share: float = 0.5,
            seed: int = 11) -> DataFrame:
    """``docs`` without its text, with the cell, the token weight, the keep
    probability and whether the document is kept.

    Only one total per cell reaches the driver. Cells are the products of the levels
    that ``targets`` names, or that the input has where ``targets`` gives a power. The
    draw hashes ``doc_id``, so a rerun keeps the same documents and rows that repeat
    an id share its fate. Null levels count as ``other``; empty texts weigh one
    token. ``keep_share`` is the share of all tokens to keep."""
    dims = list(targets)
    names = [f"mix_{d}" for d in dims]
    named = {d: [*dict.fromkeys([*t, OTHER])] for d, t in targets.items() if isinstance(t, Mapping)}
    level = lambda d, c: F.when(c.isin([k for k in named[d] if k != OTHER]), c).otherwise(OTHER) if d in named else F.coalesce(c, F.lit(OTHER))
    inputs = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(F.col("text"))}
    rows = docs.withColumns({f"mix_{d}": level(d, inputs[d]) for d in dims} | {"mix_tokens": token_weight(F.col("text"))})
    if "text" in rows.columns:
        rows = rows.drop("text")
    cells = rows.groupBy(*names).agg(F.sum("mix_tokens").alias("n")).collect()
    levels = [named.get(d) or sorted({c[n] for c in cells} | {OTHER}) for d, n in zip(dims, names)]
    places = [{v: i for i, v in enumerate(x)} for x in levels]
    at = [tuple(p[v] for p, v in zip(places, cell)) for cell in cells]
    counts = np.zeros([len(x) for x in levels])
    for place, cell in zip(at, cells):
        counts[place] = cell["n"]
    shares = []
    for axis, (d, x) in enumerate(zip(dims, levels)):
        total = counts.sum(axis=tuple(i for i in range(len(dims)) if i != axis))
        shares.append(np.array([targets[d].get(v, 0.0) for v in x]) if d in named else total ** targets[d] * (total > 0))
    take = raked(counts, shares, keep_share * counts.sum())
    rates = docs.sparkSession.createDataFrame(
        [(*cell[:-1], float(take[place] / counts[place])) for place, cell in zip(at, cells)],
        ", ".join(f"{n} string" for n in names) + ", keep_probability double")
    if len(cells) <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    rows = rows.join(rates, names, "left").select(*rows.columns, "keep_probability")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    return rows.withColumn("kept", draw < F.col("keep_probability"))


def mixed_documents(docs: DataFrame, targets: Targets = DEFAULT_TARGETS, keep_share: float = 0.5,
                    seed: int = 11) -> DataFrame:
    """The sampled rows of ``docs``, columns unchanged."""
    whole = F.struct(*docs.columns)
    rows = docs.select("doc_id", "source", "lang", "text", whole.alias("mix_row"))
    return mixture(rows, targets, keep_share, seed).where("kept").select("mix_row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cell, keep probability and draw under the default targets."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    return mixture(docs)
