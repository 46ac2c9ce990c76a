"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores what was
measured and one bit per failed rule, so that any policy (a named set of
rules) is applied later by a bitwise test, and the effect of dropping a rule
is counted without reading a text again."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE, WORD_CHAR, corpus_table, whole_text

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named rule: its bit in the ledger and the condition that fails it."""

    name: str
    bit: int
    fails: Column | None = None

    @property
    def mask(self) -> int:
        return 1 << self.bit


def quality_rules() -> list[Rule]:
    """The rules in force. A bit number is never given to another rule."""
    n = F.col("n_words")
    return [
        Rule("too_few_words", 0, n < 50),
        Rule("repeated_phrases", 1, 100 * F.col("n_repeat_words") > 50 * n),
        Rule("many_symbols", 2, 10 * F.col("n_symbols") > n),
        Rule("repeated_lines", 3, 2 * F.col("n_dup_lines") > F.col("n_lines")),
        Rule("odd_word_length", 4, (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n)),
        Rule("shouting", 5, 2 * F.col("n_capitals") > F.col("word_chars")),
    ]


#: Versioned policies: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "2024-base": ("too_few_words", "repeated_phrases"),
    "2024-full": ("too_few_words", "repeated_phrases", "many_symbols", "repeated_lines",
                  "odd_word_length", "shouting"),
}
BASE_POLICY, DEFAULT_POLICY = "2024-base", "2024-full"


def policy_mask(policy: str, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> int:
    masks = {r.name: r.mask for r in quality_rules()}
    return sum(masks[name] for name in set(policies[policy]))


def _packed(hashes: Column, bits: int) -> Column:
    """Sorted hashes, the low ``bits`` of each replaced by its position."""
    high = F.lit(-1 << bits)
    return F.sort_array(F.transform(hashes, lambda x, i: x.bitwiseAND(high).bitwiseOR(i.cast("long"))))


def _repeated(packed: Column, hashes: Column, bits: int) -> Column:
    """Positions, in order, of the hashes that occur twice or more."""
    low = F.lit((1 << bits) - 1)

    def same(x: Column, other: Column) -> Column:
        full = lambda y: F.get(hashes, y.bitwiseAND(low).cast("int"))
        return F.coalesce((F.shiftright(x, bits) == F.shiftright(other, bits)) & (full(x) == full(other)),
                          F.lit(False))

    found = F.filter(packed, lambda x, i: same(x, F.get(packed, i + 1)) | same(x, F.get(packed, i - 1)))
    return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low)))


def _repeated_pairs(pairs: Column) -> Column:
    """Positions, in order, of the hashes that occur twice or more among sorted
    pairs of hash and position."""
    same = lambda x, i: F.coalesce(F.get(pairs, i)["hash"] == x["hash"], F.lit(False))
    found = F.filter(pairs, lambda x, i: same(x, i + 1) | same(x, i - 1))
    return F.sort_array(F.transform(found, lambda x: x["at"]))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the measurements the rules read.

    ``n_repeat_words`` counts the words that lie in a three-word window which
    occurs twice or more. Window hashes are sorted together with their
    positions, so the work per text is n log n however repetitive it is."""
    hidden = {name: f"__{name}" for name in ("text", "pieces", "words", "windows", "sorted", "pairs")}
    body, pieces, w, h, s, pairs = (F.col(x) for x in hidden.values())
    df = docs.withColumn(hidden["text"], whole_text(F.col(text))).drop(text)
    df = df.withColumn(hidden["pieces"], F.split(body, SPACE))
    df = df.withColumn(hidden["words"], F.array_remove(pieces, ""))
    df = df.withColumn(hidden["windows"], F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
    short = F.size(h) < (1 << 20)
    repeats = F.size(F.array_distinct(h)) < F.size(h)
    df = df.withColumn(hidden["sorted"], F.when(short & repeats, _packed(h, 20)))
    # longer texts leave too few bits beside the position to keep equal hashes together
    df = df.withColumn(hidden["pairs"], F.when(~short & repeats, F.sort_array(F.transform(
        h, lambda x, i: F.struct(x.alias("hash"), i.cast("long").alias("at"))))))
    starts = F.when(short, _repeated(s, h, 20)).otherwise(_repeated_pairs(pairs))
    covered = F.aggregate(
        starts, F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
        lambda acc: acc["n"])
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD_CHAR))
    figures = {
        "n_words": F.size(w),
        "word_chars": F.length(body) - F.size(pieces) + 1,
        "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_capitals": F.length(F.regexp_replace(body, r"[^\p{Lu}]+", "")),
    }
    return df.withColumns({k: v.cast("long") for k, v in figures.items()}).drop(*hidden.values())


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The ledger: ``docs`` without its text, the measurements, and
    ``failed_rules`` with one bit per failed rule. Rows are kept as they are,
    repeated ones too; a null text is an empty one and fails on its length.
    Columns of ``docs`` that bear a measurement's name are replaced."""
    bits = F.lit(0).cast("long")
    for rule in quality_rules():
        bits = bits.bitwiseOR(F.when(rule.fails, F.lit(rule.mask)).otherwise(0).cast("long"))
    return measured(docs, text).withColumn("failed_rules", bits)


def passes(policy: str, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """For each rule of a policy: the documents that fail it, and those that
    only it rejects, hence what dropping the rule would bring back.

    Ledger rows are first counted by their bits (at most two to the power of
    the rules), so the second step reads a handful of rows."""
    mask = policy_mask(policy)
    names = {r.name: r.mask for r in quality_rules() if r.mask & mask}
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(k).alias("rule"), F.lit(v).cast("long").alias("mask"))
                                for k, v in names.items()])).alias("r")
    return (patterns.select("bits", "count", rules).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.mask")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.mask"), F.col("count")).otherwise(0)).alias("n_only_this_rule")))


def keep_good_documents(docs: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, columns unchanged."""
    text, turn = "__judged", "__turn"
    ledger = rule_ledger(docs.select(F.struct(*docs.columns).alias("__row"), F.col("text").alias(text)), text)
    # a filter moves below projections and would repeat their work inside each rule;
    # it stays where it is when it reads a row number
    ledger = ledger.withColumn(turn, F.monotonically_increasing_id())
    return ledger.where(passes(policy) & (F.col(turn) >= 0)).select("__row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document, with the measurements behind it."""
    ledger = rule_ledger(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"), passes(DEFAULT_POLICY).alias("kept"),
        "n_lines", "n_capitals", "failed_rules")
