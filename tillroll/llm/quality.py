"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from
Training Gopher", 2021. Evaluation needs no shuffle and runs entirely in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.texts import let, total, sanitize_text

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to in a is that for it as was with be by on not this are or from at an have
    der die das und zu den von mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les du un une en que qui dans pour pas est sur au par ce il
    el y los las del se por con no una su para es al lo como
    """.split())


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count, or on its percentage of the count named in ``per``.

    Texts with fewer than ``from_words`` words are too short to evaluate and always pass.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        """Check for a violation by cross-multiplying, so ratios exactly at a bound and 0/0 pass."""
        numerator = counts[self.count]
        denominator = lit(1)
        if self.per:
            numerator = numerator * 100
            denominator = counts[self.per]
        violated = lit(False)
        if self.at_least is not None:
            violated |= numerator < denominator * self.at_least
        if self.at_most is not None:
            violated |= numerator > denominator * self.at_most
        return violated & (counts["n_words"] >= self.from_words)


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_passages", "n_repeat_words", "n_words", at_most=20),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=250, at_most=1200),
    Rule("symbols", "n_symbols", "n_words", at_most=10),
    Rule("few_letters", "n_non_letters", "word_chars", at_most=50),
    Rule("capitals", "n_capitals", "word_chars", at_most=35),
    Rule("stutter", "n_echo_words", "n_words", at_most=40),
    Rule("few_stop_words", "n_stop_words", "n_words", at_least=4, from_words=40),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=40),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=90),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=50, from_words=40),
    Rule("short_lines", "n_words", "n_lines", at_least=300, from_words=40),
)


def assess(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``broken_rules`` names and ``kept`` flag.

    Words are split on ASCII whitespace and blank lines are ignored. All counts are 0 for null or
    empty text. Texts are never truncated, and duplicate rows each produce a result.
    """
    results = documents.select(
        "doc_id", verdict(sanitize_text(), rules, stop_words).alias("verdict")
    )
    return results.select("doc_id", "verdict.*")


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that :func:`assess` marks as ``kept``, preserving all columns."""
    return documents.filter(verdict(sanitize_text(), rules, stop_words)["kept"])


def verdict(text: Column, rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    """Compile all rules into one struct expression holding the text statistics and the result."""

    def evaluate_rules(counts: Column) -> Column:
        rule_names = (when(rule.is_broken(counts), rule.name) for rule in rules)
        violations = array_compact(array(*rule_names).cast("array<string>"))
        return counts.withField("broken_rules", violations).withField(
            "kept", size(violations) == 0
        )

    def split_text(text: Column) -> Column:
        return struct(
            text.alias("text"),
            array_remove(split(text, r"\s+"), "").alias("words"),
            F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        )

    return let(
        let(
            let(text, split_text), lambda parts: _compute_text_stats(parts, stop_words)
        ),
        evaluate_rules,
    )


def _compute_text_stats(parts: Column, stop_words: Sequence[str]) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    stop_word_variants = [*stop_words, *map(str.capitalize, stop_words)]
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_non_letters": regexp_count(text, lit(r"[\p{Punct}0-9]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": regexp_count(text, lit(r"(?:\.\.\.|…)[ \t\r]*+(?:\n|\z)")),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. The sort is skipped when all n-gram hashes are
    distinct, which is true of most texts.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(entries, i - 1)
            next_entry = get(entries, i + 1)
            return (entry["text"] == prev_entry["text"]) | (
                entry["text"] == next_entry["text"]
            )

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(get(dup_starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return total(increments)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) > size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_entry)), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
