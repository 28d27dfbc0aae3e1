"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import row_multiset, get_physical_plan, rows, read_table_rows
from tillroll.llm import queries
from tillroll.llm.credentials import Finding, find_candidates, redact, scan, train
from tillroll.llm.starter_findings import generate_starter_findings


def random_string(size, alphabet=string.ascii_letters + string.digits, seed=0):
    return "".join(random.Random(f"{size}/{seed}").choices(alphabet, k=size))


HEX_TOKEN = random_string(40, "0123456789abcdef")
SECRETS = [
    ('é token = "{}" and', HEX_TOKEN),
    (
        "some words {} more",
        "AKIA" + random_string(16, string.ascii_uppercase + "234567"),
    ),
    ("use {}.", "ghp_" + random_string(36)),
    (
        "Authorization: Bearer {}",
        f"eyJ{random_string(30)}.{random_string(50)}.{random_string(43)}",
    ),
    ("mysql://root:{}@db.example.org", "k9#Tq2!vLx"),
    ("password={}", "Tr0ub4dor&3"),
    (
        "a\n{}\nb",
        f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(64)}\n-----END RSA PRIVATE KEY-----",
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN} today",
    f'"integrity": "{random_string(88)}"',
    "request_id=3f2b8c1e-9d4a-4e7b-a1c6-5e0f7d9b2a48",
    'api_key = "YOUR_API_KEY_HERE"',
    "password = changeme",
    "call createDefaultConnectionManager in src/main/database/session2024",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return train(generate_starter_findings(spark))


def test_held_out_accuracy(spark, scanner):
    held_out = rows(generate_starter_findings(spark, count=2_000, seed=99))
    scores = scanner.scores([Finding(*row[:-1]) for row in held_out])
    assert np.mean((scores >= 0.5) == [row[-1] for row in held_out]) > 0.97


def test_scan_detects_secrets_without_false_positives(spark, scanner):
    texts = [template.format(value) for template, value in SECRETS] + NON_SECRETS
    findings = rows(
        scan(documents(spark, texts), scanner).select(
            "doc_id", "start", "end", "is_secret"
        )
    )
    assert {row[0] for row in findings} == set(range(len(texts)))
    secrets = [
        texts[doc_id][start:end]
        for doc_id, start, end, is_secret in sorted(findings)
        if is_secret
    ]
    assert secrets == [value for _, value in SECRETS]


def test_redact_handles_edge_case_long_and_duplicate_rows(spark, scanner):
    cases = [*SECRETS, (prose(50_000, 1) + " secret: {}", HEX_TOKEN)]
    clean_texts = [*EDGE_CASE_TEXTS, *NON_SECRETS]
    paths = [None] * (len(cases) + len(clean_texts))
    docs_df = documents(
        spark,
        [template.format(value) for template, value in cases] + clean_texts,
        path=paths,
    )
    expected_df = documents(
        spark,
        [template.format("[SECRET]") for template, _ in cases] + clean_texts,
        path=paths,
    )
    redacted_df = redact(docs_df.union(docs_df), scanner, path="path")
    assert row_multiset(redacted_df) == row_multiset(
        expected_df.union(expected_df)
    ) and "Exchange" not in get_physical_plan(redacted_df)
    assert rows(scan(documents(spark, []), scanner)) == []


@pytest.mark.parametrize(
    "unit", ["key=", "://a:", "A1", "-----BEGIN PRIVATE KEY----- ", "= ", "aé"]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    assert len(find_candidates(unit * 50_000)) <= 50_000


def test_train_learns_path_and_context_features_from_labels(spark):
    cases = [
        ("vault", "", True),
        ("cache", "", False),
        (None, "zork ", True),
        (None, "blip ", False),
    ]
    labelled = [
        Finding(path, prefix, random_string(30, seed=n), "")._asdict()
        | {"is_secret": label}
        for n, (path, prefix, label) in enumerate(cases * 50)
    ]
    training_df = spark.createDataFrame(pa.Table.from_pylist(labelled))
    findings = [
        Finding(path or "", prefix, random_string(30, seed=-1), "")
        for path, prefix, _ in cases
    ]
    assert list(train(training_df, max_depth=5).scores(findings) > 0.5) == [
        case[2] for case in cases
    ]
    with pytest.raises(ValueError, match="both"):
        train(training_df.filter("is_secret"))


def test_detects_tokens_in_documents_table(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    actual = row_multiset(
        queries.secret_findings(spark, data_dir).filter("is_secret").select("doc_id")
    )
    assert actual == {
        (doc_id,): text.count("token = ")
        for doc_id, text in texts.items()
        if "token = " in text
    }
