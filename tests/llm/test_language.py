import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import row_multiset, rows, read_table_rows
from tillroll.llm import queries
from tillroll.llm.language import identify, train

TRAINING = {"a": [prose(40, n, "abcé") for n in range(3)], "b": [prose(60, 9, "cdxyz")]}


def make_training_df(spark, texts_by_lang):
    samples = [(text, lang) for lang, texts in texts_by_lang.items() for text in texts]
    samples += [(None, "no text"), ("123", "no letter"), ("no language", None)]
    return documents(
        spark, [text for text, _ in samples], lang=[lang for _, lang in samples]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(make_training_df(spark, TRAINING))


def reference_code_length(training_texts, text, order=3):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""

    def iter_contexts(text):
        data = b"\xff" * order + text.encode()
        for pos in range(order, len(data)):
            yield [data[pos - length : pos] for length in range(order, -1, -1)], data[
                pos
            ]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        step for sample in training_texts for step in iter_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_sequential_reference(model):
    texts = [*EDGE_CASE_TEXTS[1:], prose(30, 20, "abcé"), prose(30, 21), ""]
    expected = [
        [reference_code_length(samples, text) for samples in TRAINING.values()]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"abc", b"zzc", b"\xff\xff\xff", b"???"])
def test_conditional_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(-model.trees["a"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_identify_handles_edge_case_long_and_duplicate_texts(spark, model):
    mixed_text = f"{prose(5_000, 1, 'abcé')} {prose(400_000, 2, 'cdxyz')}"
    docs_df = documents(spark, [None, "", "12 !", mixed_text, "abé ba"])
    result_df = identify(docs_df.union(docs_df), model).selectExpr(
        "doc_id", "lang_pred", "round(score, 2)"
    )
    expected = [(0, "und", 0), (1, "und", 0), (2, "und", 0), (3, "b", 1), (4, "a", 1)]
    assert row_multiset(result_df) == dict.fromkeys(expected, 2)
    assert rows(identify(documents(spark, []), model)) == []


def test_identify_handles_ties_and_empty_training_data(spark):
    docs_df = documents(spark, ["some text"])
    tied_model = train(
        make_training_df(spark, {"z": ["same text"], "y": ["same text"]})
    )
    assert rows(identify(docs_df, tied_model))[0][1:3] == ("y", 0.5)
    assert rows(identify(docs_df, train(make_training_df(spark, {})))) == [
        (0, "und", 0, None)
    ]


def test_train_limits_sample_and_model_size(spark):
    training_df = make_training_df(
        spark, {"a": [f"{prose(1, n)[:3]}{n:04}" for n in range(300)]}
    )
    assert (
        0
        < train(training_df, texts_per_language=20).trees["a"].levels[0].totals[0]
        <= 20 * 7
    )
    assert (
        len(train(training_df, grams_per_language=50).trees["a"].levels[-1].grams) == 50
    )


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    predictions = rows(queries.document_languages(spark, data_dir))
    assert {row[:2] for row in predictions} == {
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in labels
    }
    assert np.mean([labels[row[0]] == row[2] for row in predictions if row[1]]) > 0.98
