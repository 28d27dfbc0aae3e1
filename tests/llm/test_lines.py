import itertools
import random
import re

from pyspark.sql.functions import (
    array_join,
    col,
    greatest,
    length,
    levenshtein,
    lit,
    xxhash64,
)

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    uses_python_udf,
)
from tests.support import row_multiset, rows, read_table_rows
from tillroll.llm import line_keys, linking, queries
from tillroll.llm.lines import (
    _is_similar,
    _may_be_similar,
    duplicate_lines,
    fingerprints,
    remove_duplicate_lines,
)
from tillroll.llm.texts import joined_terms, extract_terms
from tillroll.session import settings


def test_keeps_one_line_per_duplicate_group(
    spark, small_tiles, only_built_in_functions
):
    boilerplate = prose(40, 1)
    other_line = prose(40, 2)
    long_line = prose(9_000, 3)
    shuffled = " ".join(random.Random(1).sample(boilerplate.split(), 40))
    cases = [
        (None, None),
        ("", ""),
        (
            f"{boilerplate}\n\n---\nÉté 2024\n{boilerplate}\n",
            f"{boilerplate}\n\n---\nÉté 2024\n",
        ),
        (
            f"{replace_random_words(boilerplate, 1, 1)}\n\n---\n{other_line}\r",
            f"\n---\n{other_line}\r",
        ),
        # An eight-character line matches with one differing character, but not with two.
        (f"ÉTÉ, 2024!\nété 2025\nété 2036\n  {other_line.upper()}.", "été 2036"),
        (f"added {boilerplate}", ""),
        # Same words and therefore the same SimHash, but a large edit distance.
        (shuffled, shuffled),
        (long_line, long_line),
        (f"new\nadded {long_line}", "new"),
        *[("\n".join([boilerplate] * 3), "")] * 20,
    ]
    docs_df, expected_df = (documents(spark, texts) for texts in zip(*cases))
    result_df = remove_duplicate_lines(docs_df.union(docs_df.filter("doc_id = 2")))
    assert not uses_python_udf(result_df)
    assert row_multiset(result_df) == row_multiset(
        expected_df.union(expected_df.filter("doc_id = 2"))
    )


def test_near_duplicates_are_grouped_transitively(spark):
    chain = [prose(60, 1)]
    for step in range(30):
        chain.append(replace_random_words(chain[-1], 1, step))
    duplicates_df = duplicate_lines(documents(spark, chain[::-1]))
    assert sorted(rows(duplicates_df)) == [(n, 0, 0, 0) for n in range(1, 31)]


def test_single_word_edits_have_high_recall_and_no_false_positives(spark):
    originals = [prose(15 + n % 60, n) for n in range(600)]
    copies = [replace_random_words(text, 1, n) for n, text in enumerate(originals)]
    duplicates = rows(
        duplicate_lines(documents(spark, ["\n".join(originals), "\n".join(copies)]))
    )
    assert all(row == (1, row[1], 0, row[1]) for row in duplicates)
    assert len(duplicates) >= 0.97 * len(copies)


def get_actual_and_expected_duplicates(spark, originals, copies):
    """Return the document IDs of detected duplicates, expected duplicates and similar copies.

    Similar copies are within the edit distance threshold. Expected duplicates are also within
    the SimHash Hamming distance threshold.
    """
    docs_df = documents(spark, originals + copies)
    lines_df = docs_df.selectExpr("doc_id AS node", "text AS content")
    sketches = dict(rows(fingerprints(lines_df, 0.8, 40).select("node", "sketch")))
    pairs_df = documents(spark, copies, original=originals).filter(
        "5 * levenshtein(text, original) <= greatest(length(text), length(original))"
    )
    similar_ids = {n for (n,) in rows(pairs_df.select(col("doc_id") + len(originals)))}

    def hamming_distance(a, b):
        return sum(
            ((a[half] ^ b[half]) % 2**64).bit_count() for half in ("low", "high")
        )

    expected_ids = {
        n
        for n in similar_ids
        if hamming_distance(sketches[n], sketches[n - len(originals)]) <= 40
    }
    return {row[0] for row in rows(duplicate_lines(docs_df))}, expected_ids, similar_ids


def test_detects_heavily_edited_duplicates_across_line_lengths(spark):
    lengths = [8, 12, 15, 21, 30, 43, 60, 85, 190, 400] * 30
    originals = [prose(size, n) for n, size in enumerate(lengths)]
    copies = [
        replace_random_words(text, round(0.2 * lengths[n]), n)
        for n, text in enumerate(originals)
    ]
    # Inject one synthetic typo into every word.
    short_lines = [prose(1 + n % 4, f"short {n}") for n in range(100)]
    mistyped_lines = [
        " ".join(word[:-1] + "é" for word in text.split()) for text in short_lines
    ]
    actual_ids, expected_ids, similar_ids = get_actual_and_expected_duplicates(
        spark, originals + short_lines, copies + mistyped_lines
    )
    assert actual_ids == expected_ids
    reworded_ids = similar_ids & set(range(400, 700))
    assert len(actual_ids & reworded_ids) >= 0.97 * len(reworded_ids) > 200
    assert len(actual_ids - reworded_ids) > 20


def test_detects_single_word_edits_in_lines_of_5_to_14_words(spark):
    originals = [prose(5 + n % 10, n) for n in range(500)]
    copies = [replace_random_words(text, 1, n) for n, text in enumerate(originals)]
    actual_ids, expected_ids, similar_ids = get_actual_and_expected_duplicates(
        spark, originals, copies
    )
    assert actual_ids == expected_ids
    assert len(actual_ids) >= 0.99 * len(similar_ids) > 400


def test_one_matching_low_weight_block_yields_a_candidate_pair(spark):
    # Synthetic typos in the long words leave only the short words in common.
    long_words = [
        [prose(4, f"{n}/{k}").replace(" ", "") for k in range(3)] for n in range(20)
    ]
    originals, copies = (
        [
            "a b c d e f g h i j k l m n " + " ".join(word + suffix for word in words)
            for words in long_words
        ]
        for suffix in "xy"
    )
    actual_ids, expected_ids, _ = get_actual_and_expected_duplicates(
        spark, originals, copies
    )
    assert actual_ids == expected_ids != set()


def test_hot_bucket_prunes_dissimilar_pairs_and_leaves_no_temp_files(
    spark, monkeypatch, tmp_path
):
    def spy_with_contents(pairs_df, contents_df):
        pair_counts.append(pairs_df.distinct().count())
        return with_contents(pairs_df, contents_df)

    pair_counts = []
    with_contents = linking._with_contents
    rng = random.Random(3)
    monkeypatch.setattr(linking, "_with_contents", spy_with_contents)
    # Permutations of the same words have the same SimHash and the same character counts.
    words = [letter * 5 for letter in "abcdefghijklmnop"]
    texts = [" ".join(rng.sample(words, len(words))) for _ in range(60)]
    first, second, rest = texts[30].split(" ", 2)
    monkeypatch.setattr(
        "tillroll.storage.scratch.shared_folder", lambda _: str(tmp_path)
    )
    duplicates_df = duplicate_lines(
        documents(spark, [*texts, f"{second} {first} {rest}"])
    )
    assert rows(duplicates_df) == [(60, 0, 30, 0)]
    assert sum(pair_counts) < 2 * len(texts)
    assert len(list(tmp_path.iterdir())) == 1


def test_pairs_sharing_only_a_passage_are_pruned_within_tiles(
    spark, monkeypatch, capsys
):
    def spy_with_contents(pairs_df, contents_df):
        pair_counts.append(pairs_df.count())
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            pairs_df.distinct().explain("codegen")
        return with_contents(pairs_df, contents_df)

    pair_counts = []
    with_contents = linking._with_contents
    passage = prose(60, "passage")
    monkeypatch.setattr(linking, "_with_contents", spy_with_contents)
    texts = [" ".join([prose(30, n), passage][:: n % 2 or -1]) for n in range(80)]
    copies = [replace_random_words(text, 2, n) for n, text in enumerate(texts[:6])]
    duplicates_df = duplicate_lines(documents(spark, texts + copies))
    assert sorted(rows(duplicates_df)) == [(80 + n, 0, n, 0) for n in range(6)]
    assert pair_counts[-1] < len(texts)
    # The JVM does not JIT-compile methods with more than 8,000 bytes of bytecode.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_word_insertions_and_deletions_match_without_full_edit_distance(
    spark, monkeypatch
):
    monkeypatch.setattr("tillroll.llm.lines._is_within", lambda *_: lit(False))
    originals = [prose(size, size) for size in (60, 140, 600, 5_000)]
    copies = [
        f"{prose(len(text) // 70, 'added')} {replace_random_words(text, 2, 1)}"
        for text in originals
    ]
    pairs_df = documents(spark, originals + copies, other=copies + originals)
    assert (
        rows(pairs_df.select(_is_similar(col("text"), col("other"), 0.8)))
        == [(True,)] * 8
    )


def test_word_substitutions_match_without_alignment(spark, monkeypatch):
    for name in ("_lines_up", "_is_within"):
        monkeypatch.setattr(f"tillroll.llm.lines.{name}", lambda *_: lit(False))
    originals = [prose(size, size) for size in (30, 140, 600)]
    copies = [f"{replace_random_words(text, 2, 1)} added" for text in originals]
    pairs_df = documents(spark, originals + copies, other=copies + originals)
    assert (
        rows(pairs_df.select(_is_similar(col("text"), col("other"), 0.8)))
        == [(True,)] * 6
    )


def test_prefilter_rejects_shared_passage_with_different_prefix_or_suffix(spark):
    passage = prose(60, "passage")
    texts, other_texts = (
        [f"{seed} {passage} {prose(40, seed)}", f"{prose(40, seed)} {passage} {seed}"]
        for seed in "ab"
    )
    pairs_df = documents(spark, texts, other=other_texts)
    assert (
        rows(pairs_df.select(_may_be_similar(col("text"), col("other"), 0.8)))
        == [(False,)] * 2
    )


def test_blocking_keys_are_packed_into_under_half_as_many_rows(spark):
    docs_df = documents(spark, [prose(size, size) for size in (1, 4, 12, 40, 90, 400)])
    lines_df = fingerprints(
        docs_df.selectExpr("doc_id AS node", "text AS content"), 0.8, 40
    )
    expected = []
    for node, buckets, anchors in rows(lines_df.select("node", "buckets", "anchors")):
        expected += [(node, bucket) for bucket in buckets]
        for group in anchors:
            expected += [
                (node, b << 32 | a) for a, b in itertools.combinations(group, 2)
            ]
    key_rows = rows(line_keys.blocking_keys(lines_df, "node"))
    assert len(key_rows) < len(expected) / 2
    actual = [
        (node, bucket << 32 | part % 2**32)
        for node, bucket, parts in key_rows
        for part in parts
    ]
    assert sorted(actual) == sorted(expected)


def test_each_simhash_bit_is_the_weighted_majority_of_its_block(spark):
    docs_df = documents(spark, [prose(size, size) for size in (*range(1, 40), 5_000)])
    words_df = docs_df.selectExpr(
        "doc_id", "explode(split(text, ' ')) AS word"
    ).distinct()
    votes = [[0] * 128 for _ in range(40)]
    for node, word_hash, weight in rows(
        words_df.select("doc_id", xxhash64("word"), length("word"))
    ):
        for bit, hash_bit in enumerate([*range(16), *range(32, 48)]):
            votes[node][32 * (word_hash >> 48 & 3) + bit] += (
                weight if word_hash >> hash_bit & 1 else -weight
            )
    lines_df = fingerprints(
        docs_df.selectExpr("doc_id AS node", "text AS content"), 0.8, 40
    )
    sketch_rows = sorted(rows(lines_df.select("node", "sketch.low", "sketch.high")))
    assert [low % 2**64 | high % 2**64 << 64 for _, low, high in sketch_rows] == [
        sum(1 << bit for bit, vote in enumerate(line_votes) if vote > 0)
        for line_votes in votes
    ]


def test_similarity_fast_paths_match_levenshtein(spark):
    # Generate synthetic corrupted texts on both sides of each similarity threshold.
    def corrupt_text(text):
        for _ in range(rng.randrange(len(text) // 4 + 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "é", "ab ", "𠀀"])
                + text[pos + rng.randrange(3) :]
            )
        return text or "a"

    rng = random.Random(5)
    texts = [prose(1 + n % 120, n, "aébcdefghij"[: 2 + n % 9]) for n in range(1_200)]
    pairs_df = documents(spark, texts, other=[corrupt_text(text) for text in texts])
    a, b = col("text"), col("other")
    for threshold_tenths in (3, 8, 10):
        expected = 10 * levenshtein(a, b) <= (10 - threshold_tenths) * greatest(
            length(a), length(b)
        )
        results = set(
            rows(pairs_df.select(_is_similar(a, b, threshold_tenths / 10), expected))
        )
        assert results - {(False, False)} == {(True, True)}


def test_joined_terms_matches_extract_terms(spark):
    rng, text_col = random.Random(6), col("text")
    texts = [
        "".join(rng.choices("aZé7  ,_\t𠀀🎁\u0301", k=n % 12)) for n in range(3_000)
    ]
    comparison_df = documents(spark, EDGE_CASE_TEXTS + texts).select(
        joined_terms(text_col), array_join(extract_terms(text_col), " ")
    )
    assert all(actual == expected for actual, expected in rows(comparison_df))


def test_handles_empty_input(spark):
    assert rows(remove_duplicate_lines(documents(spark, []))) == []


def test_deduplicates_lines_in_documents_table(spark, small_dir):
    before = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    after = {
        doc_id: text
        for doc_id, text, _ in rows(queries.without_duplicate_lines(spark, small_dir))
    }
    remaining_lines = [line for text in after.values() for line in text.splitlines()]
    distinct_lines = {line for text in before.values() for line in text.splitlines()}
    assert after.keys() == before.keys() and distinct_lines >= set(remaining_lines)
    assert len(set(remaining_lines)) == len(remaining_lines) > 0.9 * len(distinct_lines)
