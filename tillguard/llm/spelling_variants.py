"""Groups of words that differ by one letter, with the usual spelling of each.

Each word, closed by a mark, is written in all its rotations. When two words
differ by one replaced, missing or added letter, a rotation of each starts right
behind that letter, and both agree up to it. So near words meet where sorted
rotations share everything but the skipped letter, and a group has at most one
word per letter of the alphabet and one without the letter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored, whole_text

#: Letters of words, once capitals are lowered.
RUN = "[a-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Closes a word before it is rotated; no word contains it.
MARK = "$"
MIN_LENGTH, MIN_COUNT = 7, 2
#: A near word is the usual spelling when it is this many times as frequent.
RATIO = 10


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters in ``docs``, A to Z lowered."""
    text = F.translate(whole_text(F.col("text")), CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"({RUN})"))).alias("word"))


def _rotations(word: Column) -> Column:
    """For each place of a word: the rotation that starts behind the letter there and
    ends before it, and the letter; then the same for a letter missing there."""
    behind = lambda i, skipped: F.concat(F.substr(word, i + 1 + skipped), F.lit(MARK), F.substr(word, F.lit(1), i))
    places = F.sequence(F.lit(0), F.length(word) - 1)
    return F.concat(
        F.transform(places, lambda i: F.struct(behind(i, 1).alias("key"), F.substr(word, i + 1, F.lit(1)).alias("letter"))),
        F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: F.struct(behind(i, 0).alias("key"), F.lit("").alias("letter"))))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each ``word`` (with its count ``n``) that has near words: how many
    (``n_near``), and the most frequent one (``near``, ``near_n``), the first in
    code-point order among equals.

    A letter that is missing from a run of equal letters could be any of them; only
    the last place counts, so each pair meets once."""
    rows = vocabulary.select("word", "n", F.explode(_rotations(F.col("word"))).alias("at")).select("word", "n", "at.*")
    groups = rows.groupBy("key").agg(F.collect_list(F.struct((-F.col("n")).alias("less"), "word", "letter")).alias("members"))
    pairs = groups.where(F.size("members") > 1).select("key", "members", F.explode("members").alias("own"))
    own = F.col("own")

    def near(other: Column) -> Column:
        replaced = (other["letter"] != "") & (own["letter"] != "")
        return (other["word"] != own["word"]) & (replaced | (
            F.left("key", F.lit(1)) != F.concat(other["letter"], own["letter"])))

    found = pairs.select(own["word"].alias("word"), F.filter("members", near).alias("near")).where(F.size("near") > 0)
    best = found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))
    return best.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def final_forms(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` reaches when ``form`` is followed, as ``root``.

    Each round doubles the steps taken. A form is ``RATIO`` times as frequent as its
    word, so chains are short and have no loops."""
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = bool(roots.agg(F.max("moved")).first()[0])
        roots = roots.drop("moved")
    return roots


def spelling_groups(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row per distinct ``word`` of ``words``, which has a row per occurrence.

    ``form`` is the most frequent near word if it has at least ``ratio`` times the
    word's occurrences, ``root`` the end of the chain of forms, or the word itself.
    Null, short and rare words are left out and are nobody's near word. Words may
    hold any characters but ``MARK``."""
    vocabulary = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= min_count))
    usual = F.col("near_n") >= ratio * F.col("n")
    rows = stored(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")))
    roots = final_forms(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
