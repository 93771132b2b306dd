"""Rule-based quality filter.

A threshold table is compiled into one Spark projection: every measure is a built-in
expression over the row's own text, so the filter needs no shuffle, no Python and no
second pass, and a document never leaves its partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8

# The commonest function words of each language that the stop-word rule knows.
STOP_WORDS = {
    "en": "the of and to in is that for it as was with be by on are at from this".split(),
    "de": "der die das und ist von mit den im ein eine zu für dem auf des".split(),
    "fr": "le la les de et est un une que qui dans pour par pas sur en du".split(),
    "es": "el los las la y es una en de del por se que al con para no".split(),
}


@dataclass(frozen=True)
class Threshold:
    """A document passes when ``low <= measure <= high`` (an open end is None) or when the
    measure is null, as it is where a measure does not apply."""

    measure: str
    low: float | None = None
    high: float | None = None


# Texts of fewer than 20 words, or with over 30% of their words in repeated windows.
BASE_RULES = (Threshold("n_words", low=20), Threshold("repeat_share", high=0.3))

# Generous bounds that running prose keeps.
RULES = (
    Threshold("mean_word_chars", low=2, high=15),
    Threshold("symbols_per_word", high=0.25),
    Threshold("dup_line_share", high=0.5),
    Threshold("stop_word_share", low=0.02),
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _joined(items: Column, step: int) -> Column:
    """Hash of each item with the one ``step`` places on: three calls with steps 1, 2 and 4
    turn words into hashes of their 8-word windows."""
    n = F.greatest(F.size(items) - step, F.lit(0))
    return F.zip_with(F.slice(items, F.lit(1), n), F.slice(items, F.lit(step + 1), n), lambda a, b: F.xxhash64(a, b))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more: equal windows are neighbours
    once sorted, and the union of [p, p + 8) over their sorted positions is summed."""
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(r: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(r, i - 1)["h"] == x["h"]).otherwise(False)
            return before | F.coalesce(F.get(r, i + 1)["h"] == x["h"], F.lit(False))

        return F.array_sort(F.transform(F.filter(r, twin), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        gaps = F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x)

    # One-element arrays bind a value to a lambda variable, so it is computed once.
    bound = F.transform(F.array(ranked), positions)
    return F.get(F.transform(bound, covered), F.lit(0))


def _stop_words(words: Column, lang: Column) -> Column:
    """Number of stop words. Texts mix languages, so those of every list count; null where the
    language is named and has no list."""
    known = sorted({w for listed in STOP_WORDS.values() for w in listed})
    found = F.size(F.filter(words, lambda w: w.isin(*known, *(w.capitalize() for w in known))))
    return F.when(lang.isNull() | F.lower(F.substring(lang, 1, 2)).isin(*STOP_WORDS), found)


def with_measures(docs: DataFrame, text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``_q`` of counts and ratios of its text.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word; equal to an earlier one),
    ``n_repeat_words`` (words in 8-word windows found twice or more). ``lang_col`` names a column
    of language codes such as "de" or "pt-BR": ``stop_word_share`` is null for a language without a
    list of stop words. Texts of unknown language are held against all lists. A null text counts
    as empty; a column ``_q`` of ``docs`` is replaced, all others are kept whatever their names."""
    docs = docs.drop("_q")
    # The columns have other names meanwhile, so that none clashes with those made here.
    names = {f"c{i}": c for i, c in enumerate(docs.columns)}
    text = F.coalesce(F.col(f"c{docs.columns.index(text_col)}"), F.lit(""))
    lang = F.col(f"c{docs.columns.index(lang_col)}") if lang_col else F.lit(None).cast("string")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.toDF(*names).withColumns(
        {
            "_words": F.array_remove(F.split(text, SPACES), ""),
            "_lines": lines,
            "_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        }
    )
    words = F.col("_words")
    step = step.withColumns(
        {
            "_pairs": _joined(words, 1),
            "_chars": F.length(F.array_join(words, "")).cast("long"),
            "_stops": _stop_words(words, lang),
        }
    )
    step = step.withColumn("_fours", _joined(F.col("_pairs"), 2)).withColumn("_windows", _joined(F.col("_fours"), 4))
    windows = F.col("_windows")
    step = step.withColumn(
        "_repeats",
        F.when(F.size(F.array_distinct(windows)) < F.size(windows), _repeated_words(windows)).otherwise(F.lit(0).cast("long")),
    )
    n_words, n_lines = F.size("_words").cast("long"), F.size("_lines").cast("long")
    dup_lines = n_lines - F.size(F.array_distinct("_lines"))
    measures = F.struct(
        n_words.alias("n_words"),
        F.col("_chars").alias("word_chars"),
        F.col("_symbols").alias("n_symbols"),
        n_lines.alias("n_lines"),
        dup_lines.alias("n_dup_lines"),
        F.col("_repeats").alias("n_repeat_words"),
        _ratio(F.col("_repeats"), n_words).alias("repeat_share"),
        _ratio(F.col("_chars"), n_words).alias("mean_word_chars"),
        _ratio(F.col("_symbols"), n_words).alias("symbols_per_word"),
        _ratio(dup_lines, n_lines).alias("dup_line_share"),
        F.when(F.col("_stops").isNotNull(), _ratio(F.col("_stops"), n_words)).alias("stop_word_share"),
    )
    return step.select(*(F.col(i).alias(c) for i, c in names.items()), measures.alias("_q"))


def passes(rules: tuple[Threshold, ...], measures: str = "_q") -> Column:
    """The threshold table as one boolean expression over the measures struct."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col(f"{measures}.{rule.measure}")
        if rule.low is not None:
            verdict = verdict & F.coalesce(value >= rule.low, F.lit(True))
        if rule.high is not None:
            verdict = verdict & F.coalesce(value <= rule.high, F.lit(True))
    return verdict
