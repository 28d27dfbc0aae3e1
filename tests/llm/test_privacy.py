"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

from tests.llm.support import EDGE_CASE_TEXTS, documents, uses_python_udf
from tests.support import row_multiset, rows, read_table_rows
from tillroll.llm import queries
from tillroll.llm.privacy import DETECTORS, find_spans, named_entity_detector, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def test_spans_match_reference_regexes(spark, only_built_in_functions):
    parts = "a@b.c _d@e.f @ . + - 1.2.3.4 256 0000000000001 4111111111111111 +1 (555) 🎁 é x".split()
    rng = random.Random(1)
    texts = ["".join(rng.choices([*parts, " ", " "], k=12)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "4111-1111 1111-1111", "é a@b.cc " * 5_000]
    long_texts = ["7" * 200_000 + ".1 a@b.cc", "a" * 200_000 + " a@b" + ".c" * 50_000]
    spans_df = find_spans(documents(spark, texts + long_texts))
    expected = [
        (i, *span) for i, text in enumerate(texts) for span in reference_spans(text)
    ]
    expected += [
        (i, "email", text.index(" ") + 1, len(text))
        for i, text in enumerate(long_texts, len(texts))
    ]
    assert sorted(
        rows(spans_df.filter("kind <> 'term'").drop("replacement"))
    ) == sorted(expected)
    assert not uses_python_udf(spans_df)


def test_disclosing_terms_are_generalised_or_redacted(spark, as_on_a_cluster):
    filler = "write to the marble market or call the clinic"
    cases = [
        (
            "🎁 write to Marwenna q@x.org or Zyxt. Zyxt",
            "🎁 write to Mar* [EMAIL] or [TERM]. [TERM]",
        ),
        ("call the Fever Ward clinic Qorvex", "call the [ENTITY] clinic [TERM]"),
        ("Qorvex or fever ward", "[TERM] or [ENTITY]"),
        ("fever ward to qorvex", "[ENTITY] to [TERM]"),
        # The term appears without the entity here, but still discloses it.
        ("the Qorvex market", "the [TERM] market"),
        ("call 1.2.3.4@x.org", "call [EMAIL]"),
        (None, None),
        *[(filler, filler)] * 200,
    ]
    docs_df, expected_df = (documents(spark, texts) for texts in zip(*cases))
    spans_df = find_spans(docs_df, [*DETECTORS, named_entity_detector(["fever ward"])])
    assert row_multiset(sanitise(docs_df, spans_df)) == row_multiset(expected_df)


def test_disclosure_matches_pointwise_mutual_information(spark):
    rng = random.Random(2)
    addresses = ["1.1.1.1", "2.2.2.2", *[""] * 6]
    docs = [
        (rng.choice(addresses), {f"w{rng.randrange(150)}" for _ in range(3)})
        for _ in range(300)
    ]
    entity_counts = Counter(entity for entity, _ in docs)
    term_counts = Counter(term for _, terms in docs for term in terms)
    joint_counts = Counter(
        (entity, term) for entity, terms in docs for term in terms if entity
    )
    disclosing = {
        (entity, term)
        for (entity, term), n in joint_counts.items()
        if math.log(
            300 * n / entity_counts[entity] / term_counts[term],
            300 / entity_counts[entity],
        )
        >= 0.55
    }
    texts = [f"{entity} {' '.join(terms)}" for entity, terms in docs]
    spans = rows(
        find_spans(documents(spark, texts), max_disclosure=0.55, min_contexts=99)
    )
    actual = {
        (i, texts[i][start:end]) for i, kind, start, end, _ in spans if kind == "term"
    }
    expected = {
        (i, t)
        for i, (entity, terms) in enumerate(docs)
        for t in terms
        if (entity, t) in disclosing
    }
    assert actual == expected != set()


def get_redacted_terms(spark, texts):
    spans = rows(find_spans(documents(spark, texts)).filter("kind = 'term'"))
    return {(doc_id, texts[doc_id][start:end]) for doc_id, _, start, end, _ in spans}


def test_context_window_extends_across_other_matches(spark):
    text = "Faraway Zorbax, 42, a 17 card 4111 1111 1111 1111 or 42, a 17 Quilby Beyond"
    assert get_redacted_terms(spark, [text, *["a card 42 or 17"] * 50]) == {
        (0, "Zorbax"),
        (0, "Quilby"),
    }


def test_joint_and_marginal_counts_use_document_frequency(spark):
    filler = "is one of those who write to"
    texts = ["Zorbax q@x.org", *[f"Zorbax {filler} q@x.org"] * 3, *[filler] * 50]
    assert get_redacted_terms(spark, texts) == {(0, "Zorbax")}


def test_handles_duplicate_rows_and_empty_input(spark):
    docs_df = documents(spark, ["to a@b.cc", "to"])
    assert rows(find_spans(docs_df.union(docs_df))) == [(0, "email", 3, 9, "[EMAIL]")]
    assert rows(find_spans(documents(spark, []))) == []


def test_personal_data_query_matches_reference(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    actual = rows(queries.personal_data(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(texts)
    for doc_id, *counts, digest, spans in actual:
        expected_spans = reference_spans(texts[doc_id])
        joined = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(
            joined.encode()
        ).hexdigest() and spans.startswith(joined)
    assert sum(row[-1].startswith("term") for row in actual) < 0.01 * len(actual)
    assert any(",term" in row[-1] for row in actual)
