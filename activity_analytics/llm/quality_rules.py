"""Quality rules for web text, judged per document and per host.

A document fails outright when it is too short or repeats itself too much. A
document with many symbols is suspicious, but may be a page of code or a table on a good
host, so its host decides: the share of failing documents of each host is shrunk
towards the share of all hosts by a beta prior fitted to the hosts themselves, so
that a host with few documents is not judged by chance.

* A host may use ``MOST_SYMBOLS_PER_100_WORDS``. One that fails less often than hosts do on
  average may use more by the same factor, up to ``MOST_LENIENCE`` times as many.
* On a host whose shrunk failure share reaches ``BAD_HOST``, all documents go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.barrier import computed_once
from .expressions import SEPARATOR_RUN, words
from ..sources.staging import staged

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_SYMBOLS_PER_100_WORDS = 10
MOST_LENIENCE = 4.0
BAD_HOST = 0.9


def _repeated_words(w: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur at least twice in the word array ``w``."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at,
                                                                                    F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda x, k: (F.coalesce(F.get(ordered, k + 1)["h"] == x["h"], F.lit(False)))
                         | ((k > 0) & F.coalesce(F.get(ordered, F.greatest(k - 1, F.lit(0)))["h"] == x["h"], F.lit(False))))
        return computed_once(F.sort_array(F.transform(twins, lambda x: x["at"])), covered)

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, k: F.struct(x.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(computed_once(ordered, repeated))

    return F.when(F.size(w) <= WINDOW, F.lit(0)).otherwise(computed_once(hashes, count))


def _repeated_lines(text: Column) -> Column:
    """Lines with at least one word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: F.regexp_replace(line, SEPARATOR_RUN, "") != "")
    return computed_once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the struct ``_rules``: word, character, symbol and repetition counts and each rule's outcome."""
    text = F.col(text_col)
    counts = computed_once(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    symbols = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long")
    counted = docs.withColumn("_rules", F.struct(counts.alias("c"), symbols.alias("n_symbols"),
                                                 _repeated_lines(text).cast("long").alias("n_dup_lines")))
    n, c = F.col("_rules.c.n_words"), F.col("_rules.c")
    failed = (n < LEAST_WORDS) | (100 * c["n_repeat_words"] > MOST_REPEATED_PERCENT * n)
    return counted.withColumn("_rules", F.struct(
        n.alias("n_words"), c["word_chars"].alias("word_chars"), F.col("_rules.n_symbols").alias("n_symbols"),
        F.col("_rules.n_dup_lines").alias("n_dup_lines"), c["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"),
        (100 * F.col("_rules.n_symbols") > MOST_SYMBOLS_PER_100_WORDS * n).alias("suspicious")))


def host_failure_rates(counted: DataFrame, host_col: str = "source") -> tuple[DataFrame, float]:
    """``(<host_col>, failure_rate)`` per host, shrunk by an empirical beta prior, and the prior's mean.

    The prior has the hosts' overall failure share as its mean; its weight follows
    from how much the hosts' own shares vary beyond chance (method of moments).
    """
    bad = F.col("_rules.base_failed") | F.col("_rules.suspicious")
    hosts = staged(counted.where(F.col(host_col).isNotNull()).groupBy(host_col)
                   .agg(F.count("*").alias("n"), F.count_if(bad).alias("failed")), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts")).first()
    mean = (total["failed"] or 0) / total["n"] if total["n"] else 0.0
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("failed") / F.col("n") - mean, 2.0))).first()[0] or 0.0
    chance = mean * (1 - mean)
    between = (spread - chance * (total["hosts"] - 1)) / total["n"] if total["n"] else 0.0
    weight = max(1.0, chance / between - 1) if between > 0 else 1e6
    rate = (F.col("failed") + weight * mean) / (F.col("n") + weight)
    return hosts.select(host_col, rate.alias("failure_rate")), mean


def _judged(counted: DataFrame, host_col: str) -> DataFrame:
    """``counted`` with its host's ``_failure_rate`` and the verdict ``_kept``."""
    rates, mean = host_failure_rates(counted, host_col)
    rates = rates.select(F.col(host_col).alias("_host"), F.col("failure_rate").alias("_failure_rate"))
    judged = counted.join(rates, F.col(host_col) == F.col("_host"), "left").drop("_host") \
        .withColumn("_failure_rate", F.coalesce("_failure_rate", F.lit(mean)))
    lenience = F.when(F.col("_failure_rate") >= mean, 1.0).otherwise(
        F.least(F.lit(MOST_LENIENCE), F.try_divide(F.lit(mean), F.col("_failure_rate"))))
    too_many = 100 * F.col("_rules.n_symbols") > MOST_SYMBOLS_PER_100_WORDS * lenience * F.col("_rules.n_words")
    rejected = F.col("_rules.base_failed") | (F.col("_failure_rate") >= BAD_HOST) | too_many
    return judged.withColumn("_kept", ~rejected)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   host_col: str = "source") -> DataFrame:
    """Counts, outright failure and verdict per row: ``<id_col>, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, host_failure_rate``.

    A null or empty text has no words and fails. Rows without a host are judged by
    the mean of all hosts. Repeated rows count as often as they occur.
    """
    columns = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(host_col).alias("_source"))
    judged = _judged(staged(with_text_counts(columns, "_text").drop("_text"), "rule-counts"), "_source")
    return judged.select(F.col("_id").alias(id_col), "_rules.n_words", "_rules.word_chars", "_rules.n_symbols",
                         "_rules.n_dup_lines", "_rules.n_repeat_words", "_rules.base_failed",
                         F.col("_kept").alias("kept"), F.col("_failure_rate").alias("host_failure_rate"))


def keep_good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns, whatever these are called.

    The documents are written once with their counts, so each text is analysed once
    although the hosts' verdicts need all documents first.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"), F.col(host_col).alias("_source"))
    counted = staged(with_text_counts(rows, "_text").drop("_text"), "rule-counts")
    return _judged(counted, "_source").where("_kept").select("_row.*")
