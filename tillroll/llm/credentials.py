"""Secret scanning: broad regexes find candidates, and a random forest removes false positives.

Features include a candidate's length, character transitions, dictionary coverage, and the log odds
of its path and context words in the labelled findings (based on Saha et al., "Secrets in Source
Code: Reducing False Positives using Machine Learning", 2020). The fitted model is small enough to
send to every task, so documents are scanned and redacted without a shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, lit, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.forest import Forest, fit_forest
from tillroll.llm.texts import sanitize_text

CONTEXT_CHARS = 48
PLACEHOLDER = "[SECRET]"

# Key and token prefixes of widely used services.
KEY_PREFIXES = (
    *(
        "AKIA",
        "ASIA",
        "AIza",
        "ghp_",
        "gho_",
        "ghs_",
        "github_pat_",
        "glpat-",
        "npm_",
        "pypi-",
    ),
    *(
        "hf_",
        "sk-",
        "sk_live_",
        "rk_live_",
        "xoxb-",
        "xoxp-",
        "SG.",
        "eyJ",
        "-----BEGIN",
    ),
)
# Common words in identifiers, paths and placeholders.
DICTIONARY = tuple("""
    access account add admin api app application array assets auth base buffer build cache change
    class client code config connection content context count create data database default delete
    demo dev docs dummy element enter env environ error event example factory fake field file format
    function get handler header here home images index input insert instance item key lib list load
    local login main manager message method model module name new none null number object option
    page password path placeholder private process project public query read redacted release remove
    replace report request required resource response result sample secret server service session
    set settings source src static status string system table test text the this time todo token
    type update user util value version view with write your
    """.split())

_KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:(?!-----).)*+-----END [A-Z ]{0,40}-----|(?:\s++[A-Za-z0-9+/=]{16,})*+)",
    re.DOTALL,
)
_URL_PASSWORD = re.compile(r"://[^\s/:@]++:([^\s/@]++)@")
_ASSIGNMENT = re.compile(r"[:=]>?[ \t]*")
_SECRET_NAME = re.compile(
    r"(?:key|token|secret|passw|passphrase|pwd|credential|auth)\w*[\"']?\s*\Z",
    re.IGNORECASE,
)
_VALUE = re.compile(r"[\"']?([^\s\"',;]{6,})")
_OPAQUE_TOKEN = re.compile(
    r"(?<![\w+/-])[A-Za-z0-9+/_-]{16,}+(?:\.[A-Za-z0-9_-]{8,}+)*+={0,2}"
)
_PLAIN_VALUE = re.compile(r"[A-Z]?[a-z-]+|[0-9-]+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONSONANT_PAIR = re.compile("(?=[b-df-hj-np-tv-xz]{2})", re.IGNORECASE)
_NOT_HEX = re.compile("[^0-9a-fA-F]")

_FINDING = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "score": pa.float64(),
    }
)


class Finding(NamedTuple):
    """A candidate secret ``value``, with its document path and surrounding text."""

    path: str
    before: str
    value: str
    after: str

    def cues(self) -> tuple[list[str], list[str], list[str]]:
        """Return the path words, the context words and the word preceding the value."""
        path, before, after = (
            [word.lower() for word in _WORD.findall(text)]
            for text in (self.path, self.before, self.after)
        )
        return path, before[-3:] + after[:2], before[-1:]


@dataclass(frozen=True)
class FeatureExtractor:
    """Converts findings to feature vectors. ``odds`` maps words to log odds for each cue type."""

    dictionary: frozenset[str]
    odds: tuple[dict[str, float], ...]

    def of(self, finding: Finding) -> list[float]:
        """Return a finding's lexical features, then the min and max log odds per cue type."""
        value = finding.value
        n_chars = max(len(finding.value), 1)
        char_classes = [c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in value]
        features = [
            len(value),
            -sum(n / n_chars * math.log2(n / n_chars) for n in Counter(value).values()),
            *(char_classes.count(char_class) / n_chars for char_class in range(4)),
            len(_NOT_HEX.findall(value)) / n_chars,
            sum(a != b for a, b in pairwise(char_classes)) / n_chars,
            sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / n_chars,
            len(_CONSONANT_PAIR.findall(value)) / n_chars,
            self._covered(value.lower()) / n_chars,
            value.startswith(KEY_PREFIXES),
            finding.before.rstrip("\"' \t").endswith(("=", ":")),
        ]
        for words, log_odds in zip(finding.cues(), self.odds):
            word_scores = [0.0, *(log_odds.get(word, 0.0) for word in words)]
            features += [min(word_scores), max(word_scores)]
        return [float(feature) for feature in features]

    def _covered(self, value: str) -> int:
        """Count the characters covered by dictionary words, using greedy longest matching."""
        covered = pos = 0
        while pos < len(value):
            words = (value[pos : pos + length] for length in range(12, 2, -1))
            length = next((len(word) for word in words if word in self.dictionary), 0)
            covered, pos = covered + length, pos + max(length, 1)
        return covered


@dataclass(frozen=True)
class ScannerModel:
    """The fitted feature extractor and classifier returned by :func:`train`."""

    features: FeatureExtractor
    forest: Forest

    def scores(self, findings: list[Finding]) -> np.ndarray:
        """Return the probability that each finding is a secret."""
        return self.forest.probabilities(
            np.array([self.features.of(f) for f in findings])
        )

    def scan(self, text: str, path: str) -> list[tuple]:
        """Return ``(start, end, kind, before, value, after, score)`` for each candidate."""
        if not (spans := find_candidates(text)):
            return []
        findings = [
            Finding(
                path,
                text[max(a - CONTEXT_CHARS, 0) : a],
                text[a:b],
                text[b : b + CONTEXT_CHARS],
            )
            for a, b, _ in spans
        ]
        scored = zip(spans, findings, self.scores(findings))
        return [(*span, *finding[1:], score) for span, finding, score in scored]


def train(
    labelled_df: DataFrame,
    dictionary: Iterable[str] = DICTIONARY,
    max_findings: int = 50_000,
    n_trees: int = 40,
    max_depth: int = 10,
) -> ScannerModel:
    """Train a scanner on rows of ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

    The output of :func:`scan` has these columns, so findings can be relabelled for retraining. At
    most ``max_findings`` rows are sampled by hash. Rows with a null value or label are dropped, and
    other nulls are treated as empty strings. Raises ``ValueError`` unless both classes are present.
    """
    rows = (
        labelled_df.where("value IS NOT NULL AND is_secret IS NOT NULL")
        .select(
            *(sanitize_text(name).alias(name) for name in Finding._fields), "is_secret"
        )
        .orderBy(xxhash64(*Finding._fields))
        .take(max_findings)
    )
    findings = [Finding(*row[:-1]) for row in rows]
    labels = [bool(row[-1]) for row in rows]
    if len(set(labels)) < 2:
        raise ValueError("Training needs both true and false findings")
    cues = zip(*(finding.cues() for finding in findings))
    extractor = FeatureExtractor(
        frozenset(dictionary), tuple(_log_odds(words, labels) for words in cues)
    )
    examples = pa.table(
        {"features": list(map(extractor.of, findings)), "label": np.double(labels)}
    )
    examples = labelled_df.sparkSession.createDataFrame(examples).coalesce(1)
    return ScannerModel(extractor, fit_forest(examples, n_trees, max_depth))


def scan(
    documents: DataFrame,
    scanner: ScannerModel,
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return one row per candidate secret.

    Each row has ``doc_id``, ``path``, the span, kind, value, context, ``score`` and ``is_secret``
    (``score >= min_score``). Span offsets are in code points. The ``path`` argument names the
    document path column; null paths are treated as empty. Texts are never truncated, null and
    empty texts yield no candidates, and duplicate rows are scanned independently.
    """

    @arrow_udf(from_arrow_type(pa.list_(_FINDING)))
    def scan_udf(texts: pa.Array, paths: pa.Array) -> pa.Array:
        findings = [
            scanner.scan(text.as_py(), p.as_py()) for text, p in zip(texts, paths)
        ]
        return pa.array(findings, pa.list_(_FINDING))

    return documents.select(
        "doc_id",
        _path(path).alias("path"),
        inline(scan_udf(sanitize_text(), _path(path))),
    ).withColumn("is_secret", col("score") >= min_score)


def redact(
    documents: DataFrame,
    scanner: ScannerModel,
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Redact the secrets that :func:`scan` finds, preserving all rows, columns and nulls."""

    def redact_text(text: str, doc_path: str) -> str:
        parts, prev_end = [], 0
        for start, end, *_, score in scanner.scan(text, doc_path):
            if score >= min_score:
                parts.append(text[prev_end:start])
                prev_end = end
        return PLACEHOLDER.join([*parts, text[prev_end:]])

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = ((text.as_py(), p.as_py()) for text, p in zip(texts, paths))
        return pa.array(
            [text and redact_text(text, p) for text, p in rows], pa.string()
        )

    return documents.withColumn(
        "text", redact_udf(make_valid_utf8("text"), _path(path))
    )


def find_candidates(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for each candidate secret, merging overlapping spans."""
    candidates = [(*match.span(), "private_key") for match in _KEY_BLOCK.finditer(text)]
    candidates += [
        (*match.span(1), "url_password") for match in _URL_PASSWORD.finditer(text)
    ]
    pos = 0
    while operator := _ASSIGNMENT.search(text, pos):
        pos = operator.end()
        name = _SECRET_NAME.search(
            text, max(operator.start() - CONTEXT_CHARS, 0), operator.start()
        )
        if name and (value := _VALUE.match(text, pos)):
            candidates.append((*value.span(1), "assignment"))
            pos = value.end()
    opaque = (
        match
        for match in _OPAQUE_TOKEN.finditer(text)
        if not _PLAIN_VALUE.fullmatch(match[0])
    )
    candidates += [(*match.span(), "opaque") for match in opaque]

    spans = []
    for start, end, kind in sorted(candidates, key=lambda span: span[0]):
        if spans and start < spans[-1][1]:
            start, prev_end, kind = spans.pop()
            end = max(end, prev_end)
        spans.append((start, end, kind))
    return spans


def _path(column: str | None) -> Column:
    return lit("") if column is None else sanitize_text(column)


def _log_odds(cues: Iterable[list[str]], labels: list[bool]) -> dict[str, float]:
    """Return each word's log odds of indicating a secret, smoothed towards 0 for rare words."""
    counts = Counter(
        (word, label) for words, label in zip(cues, labels) for word in set(words)
    )
    prior = sum(labels) / len(labels)
    return {
        word: math.log(
            (counts[word, True] / prior + 10) / (counts[word, False] / (1 - prior) + 10)
        )
        for word, _ in counts
    }
