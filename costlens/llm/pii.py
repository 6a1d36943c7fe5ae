"""Personal data in texts: patterns propose spans, checks confirm them, context sets a score.

Everything is a column expression over one document, so the search is a single
pass without shuffles or Python workers. A pattern is run only on texts that
hold a character it cannot do without.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import let


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits of ``match`` pass the Luhn check: every second digit from the right counts twice."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    figures = F.transform(F.split(F.reverse(_digits(match)), ""), lambda c, i: doubled(c.cast("int"), i))
    return F.aggregate(F.filter(figures, lambda d: d.isNotNull()), F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(match: Column) -> Column:
    """Whether an account number passes the ISO 7064 check: moved head, letters as 10 to 35, remainder 1 by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    step = lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + c.cast("int")) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    figures = F.filter(F.split(moved, ""), lambda c: c != "")
    return F.aggregate(figures, F.lit(0), step) == 1


#: Characters of an account number by country.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU"}.items()
    for country in countries.split()
}

_ACCOUNT = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
_ALONE = r"(?<![A-Za-z0-9])%s(?![A-Za-z0-9])"


def _account_in(run: Column) -> Column:
    """The account number that ``run`` starts with, null if there is none.

    Words after a number can look like its last groups, so every group may be
    the last. Among ends that pass the check the country's length goes first,
    then the longest.
    """
    plain_length = lambda number: F.length(F.replace(number, F.lit(" "), F.lit("")))
    usual = F.element_at(F.create_map(*[F.lit(x) for pair in ACCOUNT_LENGTHS.items() for x in pair]), F.substring(run, 1, 2))
    ends = lambda groups: F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, 1, n), " "))
    passing = F.filter(let(F.split(run, " "), ends), lambda number: F.when(plain_length(number).between(15, 34), mod97(number)).otherwise(False))
    return let(passing, lambda found: F.coalesce(F.get(F.filter(found, lambda number: plain_length(number) == usual), F.lit(0)), F.get(found, F.lit(0))))


def account_pattern(text: Column) -> Column:
    """A pattern of just the account numbers in ``text`` that pass their check.

    Numbers are looked for from every possible start, so one that follows
    something similar is not taken for a part of it.
    """
    runs = F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9])(?=(%s)(?![A-Za-z0-9]))" % _ACCOUNT), F.lit(1))
    numbers = F.array_distinct(F.filter(F.transform(runs, _account_in), lambda number: number.isNotNull()))
    # In falling order a number comes before its own beginnings. Without numbers the pattern fits nowhere.
    any_of = lambda found: F.when(F.size(found) > 0, F.array_join(F.sort_array(found, asc=False), "|")).otherwise("(?!)")
    return F.format_string(_ALONE % "(?=[A-Z]{2}[0-9]{2})(?:%s)", let(numbers, any_of))


class Kind(NamedTuple):
    """One kind of personal data.

    ``pattern`` is the same for all texts or made from the text. ``score`` is
    the confidence of a confirmed match; one of the ``context`` words shortly
    before it adds 0.3.
    """

    name: str
    pattern: str | Callable[[Column], Column]
    needs: Callable[[Column], Column]
    confirm: Callable[[Column], Column]
    score: float
    context: str


# Runs are matched possessively from their start (or from the last match), so long runs cost linear time.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: F.contains(text, F.lit("@")),
        lambda match: F.lit(True),
        0.9,
        r"mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
        lambda match: match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.(?=.)|$)){4}$"),
        0.6,
        r"\bip\b|address|host|server",
    ),
    Kind(
        "card",
        r"[0-9]++(?:[ -][0-9]++)*+",
        lambda text: text.rlike(r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"),
        lambda match: F.when(F.length(match) >= 14, let(F.length(_digits(match)), lambda n: (n >= 14) & (n <= 19)) & luhn(match)).otherwise(False),
        0.7,
        r"card|visa|credit|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: F.contains(text, F.lit("+")),
        lambda match: F.length(_digits(match)).between(10, 15),
        0.7,
        r"phone|\btel\b|call|mobile|fax",
    ),
    Kind(
        "iban",
        account_pattern,
        lambda text: text.rlike(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"),
        lambda match: F.lit(True),
        0.6,
        r"iban|account|konto|compte|cuenta",
    ),
    Kind(
        "local",
        r"(?<![0-9A-Za-z.)-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}-[0-9]{4}(?![0-9-])",
        lambda text: text.rlike(r"[0-9]{3}-[0-9]{4}"),
        lambda match: F.lit(True),
        0.4,
        r"phone|\btel\b|call|mobile|fax|contact",
    ),
)

#: Least score of a span. Phone numbers without a country code look like other numbers and only reach it after a context word.
MIN_SCORE = 0.5

_SPAN = "array<struct<start:long,rank:int,end:long,kind:string,score:double>>"


def _parts(text: Column, kind: Kind) -> Column:
    """Matches of a kind's pattern (``found``) and the texts around them (``gaps``, one more)."""
    cut = lambda pattern: F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    return cut(F.lit(kind.pattern)) if isinstance(kind.pattern, str) else let(kind.pattern(text), cut)


def _score(parts: Column, i: Column, kind: Kind) -> Column:
    """Score of match ``i``: 0.3 more when the 40 characters before it, earlier matches included, hold a context word."""
    end = lambda piece: F.substring(piece, -40, 40)
    # Matches are not empty, so the last 40 with their gaps cover 40 characters.
    near = F.transform(F.sequence(F.greatest(i - 40, F.lit(0)), i), lambda k: F.concat(
        end(F.get(parts["gaps"], k)), F.when(k < i, end(F.get(parts["found"], k))).otherwise("")))
    return F.lit(kind.score) + F.when(F.lower(end(F.array_join(near, ""))).rlike(kind.context), 0.3).otherwise(0.0)


#: Lengths summed in one block, see :func:`_running`.
_BLOCK = 64


def _running(lengths: Column) -> Column:
    """Sum of each length and all before it.

    Blocks are summed first, then each length is added to those before it in
    its own block, so texts with very many matches take little more than linear
    time.
    """
    add = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda total, n: total + n)
    starts = F.when(F.size(lengths) > 0, F.sequence(F.lit(1), F.size(lengths), F.lit(_BLOCK))).otherwise(F.array().cast("array<int>"))
    sums = F.transform(starts, lambda first: add(F.slice(lengths, first, _BLOCK)))
    before = let(sums, lambda blocks: F.transform(blocks, lambda _, i: add(F.slice(blocks, 1, i))))
    within = lambda i: add(F.slice(lengths, i - i % _BLOCK + 1, i % _BLOCK + 1))
    return let(before, lambda blocks: F.transform(lengths, lambda _, i: F.get(blocks, F.floor(i / _BLOCK).cast("int")) + within(i)))


def _spans(text: Column, kind: Kind, rank: int, min_score: float) -> Column:
    """Confirmed spans of one kind, with positions in characters from the lengths of matches and of the gaps between."""

    def located(parts: Column) -> Column:
        found, gaps = parts["found"], parts["gaps"]
        ends = let(F.transform(found, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("long")), _running)

        def span(match: Column, i: Column, end: Column) -> Column:
            made = lambda score: F.when(score >= min_score, F.struct(
                (end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score")))
            return F.when(kind.confirm(match), let(_score(parts, i, kind), made))

        return let(ends, lambda e: F.array_compact(F.transform(found, lambda m, i: span(m, i, F.get(e, i))))).cast(_SPAN)

    return F.when(kind.needs(text), let(_parts(text, kind), located)).otherwise(F.array().cast(_SPAN))


def find_pii(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``pii``: spans (``start``, ``rank``, ``end``, ``kind``, ``score``) ordered by start, then kind.

    Positions count characters from 0, the end excluded. Within a kind, spans
    are leftmost and do not overlap; a match that fails its check or scores
    below ``min_score`` is dropped. Null and empty texts have no spans;
    repeated rows are judged alike; a column named ``pii`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = [_spans(whole, kind, rank, min_score) for rank, kind in enumerate(kinds)]
    return docs.withColumn("pii", F.array_sort(F.concat(*found)))


def mask_pii(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with every confirmed span of ``text`` replaced by its kind in brackets, such as ``[EMAIL]``.

    Kinds are masked one after another, in their order. Texts without personal
    data, null and empty ones among them, stay as they are.
    """
    masked = docs
    for kind in kinds:
        value = F.col(text)
        filled = let(_parts(value, kind), _filled(kind, min_score))
        masked = masked.withColumn(text, F.when(kind.needs(value), filled).otherwise(value))
    return masked


def _filled(kind: Kind, min_score: float) -> Callable[[Column], Column]:
    """Put a text together again from its gaps and matches, confirmed matches replaced."""

    def fill(parts: Column) -> Column:
        def piece(gap: Column, i: Column) -> Column:
            sure = F.lit(True) if kind.score >= min_score else _score(parts, i, kind) >= min_score
            tag = lambda match: F.when(match.isNotNull() & kind.confirm(match) & sure, F.lit(f"[{kind.name.upper()}]")).otherwise(match)
            return F.concat(gap, F.coalesce(let(F.get(parts["found"], i), tag), F.lit("")))

        return F.array_join(F.transform(parts["gaps"], piece), "")

    return fill
