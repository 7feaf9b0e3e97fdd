"""Quality rules: a table of thresholds compiled into one projection over each text.

Everything runs as Spark expressions inside one projection: no user functions, no
shuffle, and one pass over the table whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.llm.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[^#*$%&|<>]+"
STOP_WORDS = tuple(
    "the of and to in a is that was for it with as be on at by or are this from an not "
    "der die und des den ist im zu mit von das nicht als auch ein eine auf für dem sich "
    "le la les de et un une en du est que pour dans au des qui sur ne pas par "
    "el los las y del se por con una su para al lo como más".split()
)


class Rule(NamedTuple):
    """A text passes if low <= measure <= high; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("n_words", low=50),
    Rule("mean_word_length", low=2, high=15),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.02),
    Rule("duplicate_line_share", high=0.3),
    Rule("repeated_word_share", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the list."""
    windows = F.slice(
        F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))),
        1,
        F.greatest(F.size(words) - 2, F.lit(0)),
    )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        def starts(sorted_windows: Column) -> Column:
            same = lambda window, i: F.coalesce(F.get(sorted_windows, i) == window["window"], F.lit(False))
            twice = F.filter(ordered, lambda window, i: same(window, i - 1) | same(window, i + 1))
            return F.sort_array(F.transform(twice, lambda window: window["at"]))

        return _let(_let(F.transform(ordered, lambda window: window["window"]), starts), covered)

    placed = lambda found: F.sort_array(F.transform(found, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    return _let(
        windows,
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            _let(placed(found), repeated)
        ),
    )


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
    return _let(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long"))


def measures(text: Column) -> Column:
    """Counts and ratios of one text as a struct; a null or blank text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    spaced = reduce(lambda out, space: F.replace(out, F.lit(space), F.lit(" ")), WHITE_SPACE[1:], text)
    words = F.array_remove(F.split(spaced, " "), "")  # a single space splits without a regular expression
    counts = _let(
        words,
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            F.size(F.filter(found, lambda word: word.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeated_words(found).alias("n_repeat_words"),
        ),
    )
    lines = F.size(F.split(text, "\n"))
    symbols = F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long")

    def with_ratios(count: Column) -> Column:
        per_word = lambda value: F.when(count["n_words"] > 0, value / count["n_words"]).otherwise(0.0)
        return F.struct(
            *[count[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            per_word(count["word_chars"]).alias("mean_word_length"),
            per_word(count["n_symbols"]).alias("symbols_per_word"),
            per_word(count["n_stop_words"]).alias("stop_word_share"),
            (count["n_dup_lines"] / count["n_lines"]).alias("duplicate_line_share"),
            per_word(count["n_repeat_words"]).alias("repeated_word_share"),
        )

    full = _let(
        counts,
        lambda found: F.struct(
            *[found[name].alias(name) for name in ("n_words", "word_chars", "n_stop_words", "n_repeat_words")],
            symbols.alias("n_symbols"),
            _duplicate_lines(text).alias("n_dup_lines"),
            lines.alias("n_lines"),
        ),
    )
    return _let(full, with_ratios)


def passes(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether the measures keep to every rule of the table."""
    sides = [measured[rule.measure] >= rule.low for rule in rules if rule.low is not None]
    sides += [measured[rule.measure] <= rule.high for rule in rules if rule.high is not None]
    return reduce(lambda left, right: left & right, sides, F.lit(True))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """docs with two more columns: quality (all measures) and kept (every rule holds).

    A null text is measured as an empty one. An empty table gives an empty table;
    repeated rows are judged alike.
    """
    return docs.withColumn("quality", measures(F.col(text))).withColumn("kept", passes(F.col("quality"), rules))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    base_failed marks texts of under 50 words or with over half of their words in
    repeated three-word windows; they are never kept.
    """
    judged = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda name: F.col("quality")[name].alias(name)
    failed = (F.col("quality")["n_words"] < 50) | (
        100 * F.col("quality")["n_repeat_words"] > 50 * F.col("quality")["n_words"]
    )
    return judged.select(
        "doc_id",
        *[count(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (F.col("kept") & ~failed).alias("kept"),
    )
