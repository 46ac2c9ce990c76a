"""Personal data in texts: patterns propose spans, checksums confirm them, and
words nearby raise or lower the score.

Everything is a column expression. Positions count code points, ends are
exclusive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table, whole_text


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``needs`` is a plain string without which a
    text has no match; ``context`` are words that make a match likelier. Where the
    pattern finds only the beginning, ``whole`` turns the ``REACH`` characters from
    there on into the full match, or null."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    prior: float
    context: str
    needs: str = ""
    whole: Callable[[Column], Column] | None = None


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _byte_parts(x: Column) -> Column:
    """Whether all dotted parts are at most 255."""
    plain = lambda p: F.regexp_replace(p, "^0+", "")
    return F.forall(F.split(x, r"\."), lambda p: (F.length(plain(p)) <= 3)
                    & (F.concat(F.lit("0"), F.right(plain(p), F.lit(3))).cast("int") <= 255))


def _card(x: Column) -> Column:
    """16 to 19 digits that pass the Luhn check."""
    d = _digits(x)
    return F.length(d).between(16, 19) & F.call_function("luhn_check", d)


def _account(x: Column) -> Column:
    """An international account number: the remainder by 97 is 1 once the first
    four characters are last and letters count from 10."""
    plain = F.regexp_replace(x, " ", "")
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.array_remove(turned, ""), F.lit(0), lambda acc, c: (
        acc * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


#: Characters of an account number in each country that issues them.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
#: The longest account number with a blank before each character, and the character behind it.
REACH = 65


def _whole_account(ahead: Column) -> Column:
    """The account number at the start of ``ahead``. The country sets its length; for
    other countries it is the longest one whose checksum is right."""
    known = F.try_element_at(F.create_map(*[F.lit(x) for pair in ACCOUNT_LENGTHS.items() for x in pair]), F.left(ahead, F.lit(2)))
    lengths = F.when(known.isNotNull(), F.array(known)).otherwise(F.array(*map(F.lit, range(34, 14, -1))))
    cut = lambda n: F.call_function("regexp_extract", ahead, F.concat(
        F.lit(r"^[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){"), (n - 4).cast("string"), F.lit("}(?![A-Za-z0-9])")), F.lit(0))
    return F.get(F.filter(F.transform(lengths, cut), _account), F.lit(0))


# Greedy repeats are possessive and starts are tied to the start of a run: the
# matches stay the same and very long runs take linear time.
_LOCAL = "A-Za-z0-9._%+-"
BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda x: F.lit(True), 0.8, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _byte_parts, 0.6, "address|host|server|login", "."),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){15,}+", _card, 0.7, "card|credit|visa|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: F.length(_digits(x)).between(8, 15), 0.6,
         "phone|call|tel|mobile|fax", "+"),
)
#: Kinds that only a checksum makes trustworthy.
CHECKED_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]){11})", lambda x: x.isNotNull(), 0.9,
         "iban|bank|account|konto", whole=_whole_account),
)
#: Characters on each side of a span that are searched for context words.
CONTEXT = 40


#: More pieces than ``REACH`` characters can span: every second one is a match of four or more.
PIECES = 2 * (REACH // 4 + 1)


def _running_total(numbers: Column) -> Column:
    """Sums of an array up to each place. Each step adds the sum that ends 1, 2, 4, ...
    places before, so the work is n log n."""
    steps = F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))) - 1)
    return F.aggregate(steps, numbers, lambda sums, k: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0))))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often lambdas read it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def found(text: Column, kind: Kind) -> Column:
    """Valid spans of one kind, leftmost first: kind, start, end and score.

    The text is cut into pieces, every second one a match. Running totals of their
    lengths give the positions and the next pieces give the context, so that no step
    counts from the start of the text."""
    gaps, hits = F.split(text, kind.pattern), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.flatten(F.transform(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")),
                                   lambda p: F.array(p["gap"], F.coalesce(p["hit"], F.lit("")))))

    def spans(cut: Column) -> Column:
        def span(hit: Column, i: Column) -> Column:
            at = 2 * i + 1  # the place of the match among the pieces
            behind = F.array_join(F.slice(cut["tails"], F.greatest(at - PIECES, F.lit(0)) + 1, F.least(at, F.lit(PIECES))), "")
            ahead = F.array_join(F.slice(cut["heads"], at + 2, F.lit(PIECES)), "")
            start = F.get(cut["ends"], at - 1)
            if not kind.whole:
                return F.struct(start.alias("s"), hit.alias("x"), behind.alias("behind"), ahead.alias("ahead"))
            return _let(F.concat(hit, ahead), lambda rest: _let(kind.whole(F.left(rest, F.lit(REACH))), lambda x: F.struct(
                start.alias("s"), x.alias("x"), behind.alias("behind"), F.substr(rest, F.length(x) + 1).alias("ahead"))))

        return F.transform(cut["hits"], span)

    measured = _let(pieces, lambda p: F.struct(
        F.filter(p, lambda x, i: (i % 2 == 1) & (i < F.size(p) - 1)).alias("hits"),
        _running_total(F.transform(p, F.length)).alias("ends"),
        F.transform(p, lambda x: F.left(x, F.lit(REACH + CONTEXT))).alias("heads"),
        F.transform(p, lambda x: F.right(x, F.lit(CONTEXT))).alias("tails")))
    valid = F.filter(_let(measured, spans), lambda m: kind.valid(m["x"]))
    near = lambda m: F.lower(F.concat(F.right(m["behind"], F.lit(CONTEXT)), F.lit("\n"), F.left(m["ahead"], F.lit(CONTEXT))))
    scored = F.transform(valid, lambda m: F.struct(
        F.lit(kind.name).alias("kind"), m["s"].alias("start"), (m["s"] + F.length(m["x"])).alias("end"),
        (F.lit(kind.prior) + F.when(near(m).rlike(kind.context), 0.1).otherwise(0.0)).alias("score")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(F.contains(text, F.lit(kind.needs)), scored).otherwise(none) if kind.needs else scored


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every row with an array of spans per kind. Null texts are
    empty; repeated rows each keep their result."""
    body = docs.select("doc_id", whole_text(F.col("text")).alias("body"))
    return body.select("doc_id", *[found(F.col("body"), k).alias(k.name) for k in BASE_KINDS + CHECKED_KINDS])


def _joined(*kinds: Kind) -> Column:
    spans = F.concat(*[F.col(k.name) for k in kinds])
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    rows = personal_data(corpus_table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(_joined(*BASE_KINDS), 256).alias("base_sha256"),
        _joined(*BASE_KINDS, *CHECKED_KINDS).alias("spans"),
        F.concat(*[F.col(k.name) for k in BASE_KINDS + CHECKED_KINDS])["score"].alias("scores"))
