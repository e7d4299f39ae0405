"""Document quality: base counts and a short-circuit cascade of rules in SQL expressions.

The rules of the cascade all have to pass, so their order changes the cost and not the
verdict. It is chosen from a sample: each rule's cost is timed and its rejections are
counted there, and rules that reject most per second run first. A row that one rule
rejects is not looked at by the rules behind it.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm.storage import stored, table

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"
#: Texts that the order of the rules is estimated on.
SAMPLE_ROWS = 2000


class Rule(NamedTuple):
    """A condition under which a document is rejected."""

    name: str
    rejects: Column


def default_rules(text: str = "text") -> list[Rule]:
    """Signs of text that is not prose; each threshold leaves ordinary writing far below it.

    They read the columns of `with_base_counts` and the text itself.
    """
    return [
        # Marked-up, tabular or garbled text: more than one symbol for every three words.
        Rule("symbols", F.col("n_symbols") * 3 > F.col("n_words")),
        # Words of one or two letters, or unbroken strings such as encoded data.
        Rule("word_length", ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
        # The same lines again and again: more than half of the lines repeat an earlier one.
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.regexp_count(text, F.lit("\n")) + 1),
        # Digits and punctuation in place of letters.
        Rule("few_letters", F.regexp_count(text, F.lit(r"\p{L}+")) * 2 < F.col("n_words")),
        # Unfinished teasers: most lines end in an ellipsis.
        Rule("ellipses", F.regexp_count(text, F.lit(r"(?m)(\.\.\.|…)$")) * 2
             > F.regexp_count(text, F.lit("\n")) + 1),
    ]


def with_base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that describe a text's words, symbols and repetitions.

    `n_words`: runs of characters other than ASCII white space. `word_chars`: code points
    in them. `n_symbols`: characters of #*$%&|<>. `n_dup_lines`: lines with a word that
    equal an earlier line. `n_repeat_words`: words in runs of three words that occur twice
    or more, the first occurrence included. A null text has none of them.
    """
    spread = docs.withColumn("_trimmed", F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE_CHARACTERS)))
    spread = spread.withColumn("_words", F.when(F.col("_trimmed") == "", F.array().cast("array<string>"))
                               .otherwise(F.split("_trimmed", SPACES)))
    spread = spread.withColumn("n_words", F.size("_words").cast("long"))
    # A run's hash with its place in the low bits: equal runs are neighbours in sorted order,
    # less than n_words apart; runs with other hashes are further apart.
    spread = spread.withColumn("_hash_bits", F.expr("9223372036854775807L & -shiftleft(1L, length(bin(n_words)) + 1)"))
    spread = spread.withColumn("_runs", F.expr("""
        sort_array(transform(slice(_words, 1, greatest(n_words - 2, 0)), (word, i) ->
            xxhash64(word, get(_words, i + 1), get(_words, i + 2)) & _hash_bits | i))"""))
    spread = spread.withColumn("_again", F.expr("""
        filter(_runs, (run, i) -> get(_runs, i + 1) - run < n_words OR run - get(_runs, i - 1) < n_words)"""))
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                     lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "")
    return (spread.withColumn("_lines", lines)
            .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", F.expr("""
                CAST(size(array_distinct(flatten(transform(transform(_again, run -> run & ~_hash_bits),
                     at -> array(at, at + 1, at + 2))))) AS bigint)"""))
            .drop("_trimmed", "_words", "_hash_bits", "_runs", "_again", "_lines"))


def cascade_order(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejections per second of their own, most first, as measured on the sample."""
    def seconds(*columns: Column) -> tuple[float, int]:
        began = time.perf_counter()
        row = sample.agg(F.count(F.lit(1)), *columns).first()
        return time.perf_counter() - began, row[-1] or 0

    seconds()
    idle = seconds()[0]
    measured = []
    for rule in rules:
        rejections = F.count_if(F.coalesce(rule.rejects, F.lit(False)))
        seconds(rejections)  # compiles the expression
        took, rejected = seconds(rejections)
        measured.append((rejected / max(took - idle, 1e-4), rule))
    return [rule for _, rule in sorted(measured, key=lambda x: -x[0])]


def passes(rules: list[Rule]) -> Column:
    """True where no rule rejects; a rule is evaluated only for rows that those before it let pass."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.rejects, F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def judged(docs: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id",
           text: str = "text") -> DataFrame:
    """Base counts, `base_failed` and `kept` for every document.

    `base_failed`: under 50 words, or more than half of the words in repeated runs. `kept`:
    the base test and every rule of the cascade let the document pass. Null and empty texts
    have no words and fail. Rows keep their number, repeated ids included.
    """
    rules = rules or default_rules(text)
    docs = docs.select(id_column, text)
    every = F.greatest(F.lit(1), F.floor(F.lit(docs.select(id_column).count()) / SAMPLE_ROWS))
    sample = stored(with_base_counts(docs.where(F.pmod(F.xxhash64(id_column), every) == 0), text), "rule-sample")
    rules = cascade_order(sample, rules)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (with_base_counts(docs, text).withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(rules))))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict of all rules for every document."""
    return judged(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
