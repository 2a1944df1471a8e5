"""Quality rules as a cascade that stops at a text's first failure.

How long each rule takes and how many texts it rejects is measured on a
sample. Rules then run in the order of rejections per second, so most bad
texts never reach the expensive ones. The order changes the time only.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import stored
from storelens.sources.tables import read_table

#: Rows, at most about so many, that costs and rejections are measured on.
SAMPLE_ROWS = 2000
WINDOW = 5
SPACES = " \t\n\x0b\x0c\r"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \\t-\\r]+"), "")


def word_chars(text: Column) -> Column:
    return F.char_length(F.translate(text, SPACES, "")).cast("long")


def symbols(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long")


def lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)


def repeated_lines(text: Column) -> Column:
    return _with(lines(text), lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(words: Column) -> Column:
    """Words inside runs of WINDOW words that occur twice or more in the text."""
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def twice(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(x["h"] == F.get(ordered, i)["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, i - 1))),
                                        lambda x: x["i"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    def count(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            _with(_with(ordered, twice), covered))

    return _with(words, lambda w: F.when(F.size(w) < WINDOW, 0).otherwise(_with(hashes(w), count)).cast("long"))


def too_short(text: Column) -> Column:
    return F.size(split_words(text)) < 10


def repetitive(text: Column) -> Column:
    return _with(split_words(text), lambda w: 100 * repeated_words(w) > 20 * F.size(w))


def symbol_ridden(text: Column) -> Column:
    """More than one symbol for ten words."""
    return 10 * symbols(text) > F.size(split_words(text))


def repeats_lines(text: Column) -> Column:
    """More than three in ten lines copy an earlier one."""
    return _with(lines(text), lambda x: 10 * (F.size(x) - F.size(F.array_distinct(x))) > 3 * F.size(x))


def odd_word_length(text: Column) -> Column:
    """Words of fewer than 2 or more than 15 characters on average."""
    return _with(F.size(split_words(text)), lambda n: (word_chars(text) < 2 * n) | (word_chars(text) > 15 * n))


#: Each rule takes the text and says whether to reject it.
RULES: tuple[Callable[[Column], Column], ...] = (too_short, repetitive, symbol_ridden, repeats_lines, odd_word_length)


def by_rejection_per_cost(docs: DataFrame, rules: tuple = RULES) -> list[Callable[[Column], Column]]:
    """The rules in the order in which they reject most per second on a sample of ``docs``."""
    rows = docs.count()
    sample = stored(docs.select("text").sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=7), "rule-sample")
    worth = []
    for rule in rules:
        began = time.monotonic()
        rejected = sample.agg(F.count_if(rule(F.coalesce("text", F.lit(""))))).first()[0]
        worth.append(rejected / (time.monotonic() - began))
    return [rule for _, rule in sorted(zip(worth, rules), key=lambda x: -x[0])]


def passes(text: Column, rules: list[Callable[[Column], Column]]) -> Column:
    """Whether no rule rejects the text; rules after the first that does aren't worked out."""
    text = F.coalesce(text, F.lit(""))
    return reduce(lambda rest, rule: F.when(rule(text), False).otherwise(rest), reversed(rules), F.lit(True))


def keep_good(docs: DataFrame, rules: tuple = RULES) -> DataFrame:
    """The rows of ``docs(text, ...)`` that pass all rules. Null and empty texts are too short."""
    return docs.where(passes(F.col("text"), by_rejection_per_cost(docs, rules)))


def quality_counts(docs: DataFrame, rules: tuple = RULES) -> DataFrame:
    """What the rules look at, and their verdict, for each row of ``docs(doc_id, text, ...)``.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too short or repetitive) and kept. A null
    text is empty: all counts are 0 and it is rejected.
    """
    order = by_rejection_per_cost(docs, rules)
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", "text", split_words(text).alias("words")).select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"), word_chars(text).alias("word_chars"),
        symbols(text).alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))
    counted = counted.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    rest = [r for r in order if r not in (too_short, repetitive)]
    return counted.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes(F.col("text"), rest))).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality_counts(read_table(spark, root, "documents"))
