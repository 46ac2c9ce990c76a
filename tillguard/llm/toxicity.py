"""Toxicity scores by weak supervision.

Word stems and text patterns vote. A stem may be one that clean texts have too,
but less often, so some voters want it repeated. A generative label model estimates how
accurate each voter is and how far voters repeat each other, and turns their
votes into posterior labels; a linear classifier trained on those scores every
text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .common import corpus_table, stored, whole_text

#: Insults that vote even before any label is seen.
SEED_STEMS = ("idiot", "moron", "stupid", "scumbag", "pathetic", "worthless")
#: Patterns that vote when they fit anywhere in a text.
PATTERNS = {"shouting": r"(?:\b[A-Z]{4,}\b\W+){4}", "exclaiming": r"!{2,}", "masked": r"\b\w\*{2,}\w*"}
STEM_LENGTHS = (4, 5, 6)
#: How many words of a text must share a stem before a voter speaks up.
TIMES = (1, 2, 3, 4, 6)
#: Repeats count within so many words; a long text repeats any stem somewhere.
NEARBY = 100
#: Stands for all languages together.
ANY = "*"
#: Frequent words that tell the language of a text.
COMMON_WORDS = {
    "de": ("der", "die", "das", "und", "ist", "nicht", "ein", "von", "zu", "den"),
    "en": ("the", "and", "of", "to", "is", "that", "for", "with", "was", "it"),
    "es": ("el", "los", "que", "y", "las", "una", "por", "con", "del", "para"),
    "fr": ("le", "les", "et", "des", "une", "est", "dans", "du", "pour", "qui"),
}
PREDICT_AT = 0.7
#: Votes that the first guess of a voter's accuracy stands for.
PRIOR = 5.0
#: Correlation, given the label, from which two voters count as repeating each other.
REPEATED = 0.8
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Settings:
    """Bounds of what is fitted: labelled documents of each class, voters, and
    how much likelier a stem must be in toxic texts. A stem is in at least ``min_rows``
    toxic texts and ``min_share`` of them. One that is learned from a single language
    must also be so uneven that chance explains it with odds of e to the power of
    minus ``min_evidence`` at most."""

    toxic_rows: int = 3000
    clean_rows: int = 6000
    voters: int = 300
    min_rows: int = 3
    min_share: float = 0.02
    min_odds: float = 60.0
    min_evidence: float = 10.0


class Stem(NamedTuple):
    """A word beginning, how often a text must have it nearby, and in which language."""

    start: str
    times: int = 1
    lang: str = ANY


def text_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def language(words: list[str]) -> str:
    """The language whose common words a text has most often; empty if none."""
    count = Counter(words)
    hits = {lang: sum(count[w] for w in common) for lang, common in COMMON_WORDS.items()}
    best = max(hits, key=hits.get)
    return best if hits[best] else ""


def stem_times(words: list[str], lengths: Iterable[int], known: Container[str] | None = None) -> dict[str, int]:
    """How often a text has each word beginning, or each known one, within ``NEARBY``
    words; counted up to the highest of ``TIMES``."""
    starts = {w: own for w in set(words)
              if (own := [w[:n] for n in lengths if len(w) >= n and (known is None or w[:n] in known)])}
    times: dict[str, int] = {}
    places: dict[str, list[int]] = {}
    for at, word in enumerate(words) if starts else ():
        for start in starts.get(word, ()):
            near = [p for p in places.get(start, ())[1 - TIMES[-1]:] if at - p < NEARBY] + [at]
            places[start] = near
            times[start] = max(times.get(start, 0), len(near))
    return times


class Voters:
    """Finds which voters speak up for a text: stems first, then patterns, then
    one that votes for a clean text because no stem was found."""

    def __init__(self, stems: list[Stem]):
        self.stems: dict[str, list[tuple[int, Stem]]] = {}
        for i, stem in enumerate(stems):
            self.stems.setdefault(stem.start, []).append((i, stem))
        self.lengths = sorted({len(s) for s in self.stems})
        self.patterns = [re.compile(p) for p in PATTERNS.values()]
        self.first_pattern = len(stems)
        self.size = len(stems) + len(PATTERNS) + 1

    def votes(self, text: str | None) -> list[int]:
        text, words = text or "", text_words(text)
        lang = language(words)
        found = [i for start, times in stem_times(words, self.lengths, self.stems).items()
                 for i, s in self.stems[start] if times >= s.times and s.lang in (ANY, lang)]
        clean = [] if found else [self.size - 1]
        return [*found, *(self.first_pattern + i for i, p in enumerate(self.patterns) if p.search(text)), *clean]


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, settings: Settings) -> DataFrame:
    """Texts and labels to learn from: at most the set number of each class,
    drawn by a hash of the id, none of them held out. Copies count once."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("label"))
    draw = lambda label, n: known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = draw(1, settings.toxic_rows).union(draw(0, settings.clean_rows))
    # at most toxic_rows + clean_rows rows of two numbers
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("label").alias("label"))


def toxic_stems(sample: DataFrame, settings: Settings) -> list[Stem]:
    """Word beginnings that toxic texts have, or repeat, far more often than clean
    ones: in all languages together, or in one of them."""
    guess = F.udf(lambda text: language(text_words(text)))
    texts = sample.select("label", F.explode(F.array(F.lit(ANY), guess("text"))).alias("lang"))
    totals = texts.groupBy("lang").agg(F.sum("label").alias("all_toxic"), F.sum(1 - F.col("label")).alias("all_clean"))
    totals = totals.where("all_toxic > 0 and all_clean > 0")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for words, label in zip(map(text_words, batch["text"]), batch["label"]):
                lang = language(words)
                for start, n in stem_times(words, STEM_LENGTHS).items():
                    seen[start, 1, ANY, label] += 1
                    seen.update((start, times, lang, label) for times in TIMES if n >= times)
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["start", "times", "lang", "label", "n"])

    rows = sample.mapInPandas(counted, "start string, times int, lang string, label int, n long").groupBy("start", "times", "lang").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"))
    rows = rows.join(F.broadcast(totals), "lang")  # one row per language
    toxic, clean, all_toxic, all_clean = (F.col(c) for c in ("toxic", "clean", "all_toxic", "all_clean"))
    odds = (toxic / all_toxic) / ((clean + 0.5) / all_clean)
    # how much likelier the split is with the stem's own toxic share than with that of all texts
    lift = lambda part, whole: F.when(part > 0, part * F.log(part / (toxic + clean) * (all_toxic + all_clean) / whole)).otherwise(0.0)
    evidence = lift(toxic, all_toxic) + lift(clean, all_clean)
    best = (rows.where((toxic >= F.greatest(F.lit(settings.min_rows), settings.min_share * all_toxic)) & (odds >= settings.min_odds)
                       & ((F.col("lang") == ANY) | (evidence >= settings.min_evidence)))
            .orderBy(F.desc(toxic / all_toxic - settings.min_odds * clean / all_clean), F.length("start"), "start", "times", "lang")
            .limit(10 * settings.voters).collect())
    found = [Stem(r["start"], r["times"], r["lang"]) for r in best]
    everywhere = {s.start for s in found if s.lang == ANY}
    chosen: list[Stem] = []
    for stem in [*found, *map(Stem, SEED_STEMS)]:
        known = stem.lang != ANY and stem.times == 1 and stem.start in everywhere
        if len(chosen) < settings.voters and not known and not any(
                c[1:] == stem[1:] and (stem.start.startswith(c.start) or c.start.startswith(stem.start)) for c in chosen):
            chosen.append(stem)
    return chosen


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability that each text is toxic, from votes alone.

    ``votes`` has one column per voter, true where it speaks up; the last one
    votes for clean, the others for toxic. ``start`` has first guesses of their
    accuracies. Voters whose votes go together more than the label explains
    share their weight. Neither class is taken to be likelier beforehand."""
    sign = np.where(np.arange(votes.shape[1]) == votes.shape[1] - 1, -1.0, 1.0)
    spoken, accuracy, weight = votes.sum(axis=0), start, np.ones(votes.shape[1])
    for _ in range(rounds):
        belief = votes @ (sign * weight * np.log(accuracy / (1 - accuracy)))
        toxic = 1 / (1 + np.exp(-np.clip(belief, -30, 30)))
        right = np.where(sign > 0, toxic @ votes, (1 - toxic) @ votes)
        # first guesses count like PRIOR votes, which only matters for voters that rarely speak up
        accuracy = np.clip((right + PRIOR * start) / (spoken + PRIOR), 0.05, 0.99)
        expected = np.outer(toxic, toxic @ votes / max(toxic.sum(), 1e-9)) + np.outer(
            1 - toxic, (1 - toxic) @ votes / max((1 - toxic).sum(), 1e-9))
        rest = votes - expected
        scale = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
        together = np.clip(rest.T @ rest / len(rest) / np.outer(scale, scale), 0, 1)
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + np.where(together > REPEATED, together, 0).max(axis=1))
    return toxic


def linear_classifier(votes: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the intercept last."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + penalty * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(curve, slope)
    return w


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> tuple[list[Stem], np.ndarray]:
    """The stems that vote and the classifier's weights.

    Only votes on the bounded sample reach the driver. Without labels of both
    classes the seed stems vote alone."""
    sample = stored(labelled_sample(docs, labels, settings))
    stems = toxic_stems(sample, settings)
    voters = Voters(stems)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "votes": [voters.votes(x) for x in batch["text"]]})

    rows = sample.mapInPandas(listed, "label int, votes array<int>").collect()
    if not any(r["label"] for r in rows) or all(r["label"] for r in rows):
        weights = np.zeros(voters.size + 1)
        weights[:len(stems)], weights[-1] = 5.0, -3.0
        return stems, weights
    votes, label = np.zeros((len(rows), voters.size)), np.array([r["label"] for r in rows], float)
    for i, r in enumerate(rows):
        votes[i, r["votes"]] = 1
    agree = label @ votes
    agree[-1] = (1 - label) @ votes[:, -1]
    start = np.clip((agree + 1) / (votes.sum(axis=0) + 2), 0.05, 0.99)
    return stems, linear_classifier(votes, label_model(votes, start))


def toxicity(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``doc_id`` and score of every row of ``docs``; null and empty texts get
    the score of a text without any finding."""
    stems, weights = fit(docs, labels, settings)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        voters, value, base = Voters(stems), weights.tolist(), float(weights[-1])
        for texts in batches:
            total = np.array([base + sum(value[i] for i in voters.votes(x)) for x in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.select("doc_id", score(whole_text(F.col("text"))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    scores = toxicity(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= PREDICT_AT).cast("int").alias("predicted"))
