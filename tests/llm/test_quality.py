import random
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    uses_python_udf,
    split_on_whitespace,
)
from tests.support import row_multiset, get_physical_plan, rows, read_table_rows
from tillroll.llm import queries
from tillroll.llm.quality import Rule, assess, filter_by_quality

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GOOD_TEXT = " ".join(f"the {prose(4, n)} of {prose(3, -n - 1)}." for n in range(8))


def counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    samples = [
        "".join(rng.choices(["a ", "b ", "a\n", "# ", "\n"], k=n)) for n in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *samples,
        "a " * 5,
        "a " * 6,
        f"{prose(40_000, 1)} {prose(30_000, 1)}",
    ]
    actual = rows(
        assess(documents(spark, texts)).orderBy("doc_id").select(COUNT_COLUMNS)
    )
    assert actual == list(map(counts, texts))


def test_low_quality_texts_fail_expected_rules(spark):
    cases = {
        "too_short": "the few words",
        "repeated_passages": f"{GOOD_TEXT} {GOOD_TEXT}",
        "word_length": GOOD_TEXT.replace(" ", "") + " the a" + " ".join("bcdefghijk"),
        "symbols": GOOD_TEXT.replace(" ", "# "),
        "few_letters": " ".join(f"the {n}00000" for n in range(30)),
        "capitals": GOOD_TEXT.upper(),
        "stutter": " ".join(f"{word} {word}" for word in GOOD_TEXT.split()),
        "few_stop_words": prose(60, 1),
        "repeated_lines": f"{GOOD_TEXT}\nhome\nhome\nhome",
        "bullet_lines": "- " + GOOD_TEXT.replace(". ", "\n- "),
        "cut_off_lines": GOOD_TEXT.replace(". ", "...\n"),
        "short_lines": GOOD_TEXT.replace(" ", "\n"),
    }
    verdicts_df = assess(documents(spark, [GOOD_TEXT, *cases.values()])).orderBy(
        "doc_id"
    )
    good_row, *bad_rows = rows(verdicts_df.select("kept", "broken_rules"))
    assert good_row == (True, ())
    assert all(
        rule in violations and not kept
        for rule, (kept, violations) in zip(cases, bad_rows)
    )


def test_ratio_threshold_is_inclusive(spark):
    rules = [Rule("symbols", "n_symbols", "n_words", at_most=10)]
    docs_df = documents(spark, ["#" + prose(10, 1), "#" + prose(9, 1), None])
    assert sorted(rows(filter_by_quality(docs_df, rules).select("doc_id"))) == [
        (0,),
        (2,),
    ]
    assert filter_by_quality(docs_df, []).count() == 3


def test_filter_preserves_columns_and_duplicates_without_shuffle(spark):
    docs_df = documents(spark, [GOOD_TEXT, *EDGE_CASE_TEXTS[:5]])
    filtered_df = filter_by_quality(docs_df.union(docs_df))
    assert row_multiset(filtered_df) == {rows(docs_df.filter("doc_id = 0"))[0]: 2}
    assert not uses_python_udf(filtered_df) and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert rows(assess(documents(spark, []))) == []


def test_quality_verdicts_match_labels(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    verdicts = {row[0]: row for row in rows(queries.quality_verdicts(spark, data_dir))}
    for doc_id, text in texts.items():
        n_words, *_, n_repeated = expected = counts(text)
        assert verdicts[doc_id][1:7] == (
            *expected,
            n_words < 10 or 5 * n_repeated > n_words,
        )
    labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if not verdicts[row["doc_id"]][6]
    ]
    assert sum(
        verdicts[row["doc_id"]][7] == row["quality"] for row in labels
    ) > 0.99 * len(labels)
