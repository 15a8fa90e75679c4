"""Rule-based quality filter: text statistics and a threshold table, evaluated by built-in column functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.words import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a al and are as at au avec be by con das de del dem den der des die du ein el en es est et for from he im in is it la "
    "las le les los mit no of on ou par pas pour que qui se su sur te that the this to un una und une von was with y zu"
)

#: (rule, statistic, least, most): a text passes if the statistic lies within the bounds; None is no bound.
RULES: list[tuple[str, str, float | None, float | None]] = [
    ("word_length", "mean_word_chars", 2, 20),
    ("symbols", "symbols_per_word", None, 0.1),
    ("exclamations", "exclamations_per_word", None, 0.3),
    ("capitals", "capital_share", None, 0.6),
    ("stop_words", "stop_word_share", 0.02, None),
    ("repeated_lines", "repeated_line_share", None, 0.4),
]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once and use it several times within one expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column, window: int) -> Column:
    """How many words lie in windows of ``window`` words that occur at least twice among the words.

    Windows are compared by 64-bit hash. Most texts repeat no half window, which settles them; in the others, sorted
    windows show where the repeats are.
    """

    def covered(starts: Column) -> Column:
        gap = lambda start, place: F.least(F.lit(window), F.coalesce(F.get(starts, place + 1) - start, F.lit(window)))
        return F.aggregate(F.transform(starts, gap), F.lit(0), lambda total, part: total + part)

    def repeated_starts(ranked: Column) -> Column:
        same = lambda one, place: F.coalesce(F.get(ranked, place)["hash"] == one["hash"], F.lit(False))
        twice = F.transform(ranked, lambda one, place: F.when(same(one, place - 1) | same(one, place + 1), one["start"]))
        return F.sort_array(F.filter(twice, lambda start: start.isNotNull()))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda one, start: F.struct(one.alias("hash"), start.alias("start"))))
        return _let(_let(ranked, repeated_starts), covered)

    half = window_hashes(words, window // 2)
    repeats = _let(half, lambda hashes: F.size(F.array_distinct(hashes)) < F.size(hashes))
    return F.when(repeats, _let(window_hashes(words, window), count)).otherwise(0).cast("long")


def window_hashes(words: Column, window: int) -> Column:
    """Hash of every ``window`` consecutive words; empty if there are fewer."""
    count = F.greatest(F.size(words) - (window - 1), F.lit(0))
    shifted = F.arrays_zip(*[F.slice(words, start + 1, count) for start in range(window)])
    return F.transform(shifted, lambda group: F.xxhash64(group))


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows with the counts and ratios that the rules judge. A null text counts as empty; ratios of texts without
    words, letters or lines are 0. Columns of these names are replaced."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    spaced = reduce(lambda part, space: F.replace(part, F.lit(space), F.lit(" ")), "\t\n\x0b\x0c\r", text)
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD_PATTERN)))
    counts = docs.withColumns({"_words": words, "_lines": lines}).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_window_words(F.col("_words"), REPEAT_WINDOW),
            "_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "_stops": F.size(F.filter("_words", lambda word: word.isin(*STOP_WORDS.split()))),
            "_marks": F.regexp_count(text, F.lit("!")),
        }
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.withColumns(
        {
            "mean_word_chars": share("word_chars", "n_words"),
            "symbols_per_word": share("n_symbols", "n_words"),
            "exclamations_per_word": share("_marks", "n_words"),
            "capital_share": share("_capitals", "word_chars"),
            "stop_word_share": share("_stops", "n_words"),
            "repeated_line_share": share("n_dup_lines", "n_lines"),
        }
    ).drop("_words", "_lines", "_capitals", "_stops", "_marks")


def failed_rules(rules: list[tuple[str, str, float | None, float | None]] = RULES) -> Column:
    """Names of the rules that a row of statistics breaks, as one expression compiled from the table."""
    broken = []
    for name, statistic, least, most in rules:
        if least is not None:
            broken.append(F.when(F.col(statistic) < least, F.lit(name)))
        if most is not None:
            broken.append(F.when(F.col(statistic) > most, F.lit(name)))
    return F.array_distinct(F.array_compact(F.array(*broken)))


def judge_quality(docs: DataFrame, text_column: str = "text", rules: list = RULES, least_words: int = 20) -> DataFrame:
    """Add the statistics, ``failed`` (names of broken rules), ``base_failed`` and ``kept``.

    The base rules come first: at least ``least_words`` words, and at most 30 % of the words in repeated windows. A text
    is kept if it passes these and breaks no rule of the table. Null and empty texts fail the base rules.
    """
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return text_statistics(docs, text_column).withColumns(
        {"failed": failed_rules(rules), "base_failed": base}
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
