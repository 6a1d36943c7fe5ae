"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is a built-in column expression over the words and lines of one
document, so the filter is a single narrow pass without shuffles or user
functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import let, words_of

#: Frequent function words of English, French, German and Spanish, lower case.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was",
    "de", "la", "le", "les", "et", "des", "un", "une", "que", "en",
    "der", "die", "das", "und", "den", "von", "ist", "nicht", "mit", "zu",
    "el", "los", "las", "y", "del", "se", "por", "con", "para", "no",
)


class Rule(NamedTuple):
    """A document passes when ``measure`` lies from ``low`` to ``high``, both included."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Default thresholds. Ratios are shares of words, characters or lines of the document.
RULES = (
    Rule("n_words", low=50),
    Rule("repeat_word_ratio", high=0.5),
    Rule("mean_word_length", low=2.0, high=15.0),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.5),
)


def _repeat_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in ``words``.

    Windows are compared by their 64-bit hashes. A document whose hashes all
    differ has none. With a few repeated hashes, each window is looked up among
    them; with many, sorting hashes with their positions keeps the work near
    linear in the length of the text.
    """
    last = F.greatest(F.size(words) - 2, F.lit(0))
    hashes = F.transform(F.slice(words, 1, last), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    same = lambda ordered, a, k: F.coalesce(F.get(ordered, k)["hash"] == a["hash"], F.lit(False))

    def sorted_positions(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return let(pairs, lambda p: F.transform(p, lambda a, k: F.when(same(p, a, k + 1) | same(p, a, k - 1), a["at"])))

    def positions(h: Column) -> Column:
        twice = let(F.sort_array(h), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i + 1))))
        few = lambda t: F.transform(h, lambda x, i: F.when(F.array_contains(t, x), i))
        return let(twice, lambda t: F.when(F.size(t) <= 64, few(t)).otherwise(sorted_positions(h)))

    def covered(at: Column) -> Column:
        new_words = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)

    return let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), let(F.sort_array(F.array_compact(positions(h))), covered)
    ).otherwise(0))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``measures``: counts and ratios of each document.

    A null text counts as empty; ratios of an empty document are null.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    with_words = docs.withColumn("measures", F.struct(words_of(F.col(text)).alias("words"), lines.alias("lines"), whole.alias("whole")))

    def counts(m: Column) -> Column:
        words, kept_lines = m["words"], m["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(m["whole"], F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(kept_lines).cast("long").alias("n_lines"),
            (F.size(kept_lines) - F.size(F.array_distinct(kept_lines))).cast("long").alias("n_dup_lines"),
            let(words, _repeat_words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    def ratios(c: Column) -> list[Column]:
        share = lambda part, of: F.when(c[of] > 0, c[part] / c[of])
        return [
            share("word_chars", "n_words").alias("mean_word_length"),
            share("n_symbols", "n_words").alias("symbols_per_word"),
            share("n_stop_words", "n_words").alias("stop_word_ratio"),
            share("n_repeat_words", "n_words").alias("repeat_word_ratio"),
            share("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        ]

    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")
    return with_words.withColumn("measures", let(counts(F.col("measures")), lambda c: F.struct(*[c[n].alias(n) for n in names], *ratios(c))))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``measures``, ``failed_rules`` (names of the measures out of range) and ``kept``.

    ``rules`` is compiled into one projection. A measure without a value
    (ratios of an empty document) fails no rule; repeated and tied rows are
    judged alike; an empty table gives an empty table. Columns of ``docs``
    named like the three results are replaced.
    """
    value = lambda rule: F.col("measures")[rule.measure]
    outside = lambda rule: (value(rule) < rule.low if rule.low is not None else F.lit(False)) | (
        value(rule) > rule.high if rule.high is not None else F.lit(False))
    failed = F.array_compact(F.array(*[F.when(outside(rule), F.lit(rule.measure)) for rule in rules]))
    return measured(docs, text).withColumn("failed_rules", failed).withColumn("kept", F.size("failed_rules") == 0)


def passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns.

    The row number keeps Spark from moving the filter below the measures,
    where it would compute them once for every time a rule mentions them.
    """
    columns = [F.col("`%s`" % name.replace("`", "``")) for name in docs.columns]
    judged = apply_rules(docs.select(F.struct(*columns).alias("row"), F.col(text).alias("_text")), rules, "_text")
    return judged.withColumn("_number", F.monotonically_increasing_id()).filter("kept and _number >= 0").select("row.*")
