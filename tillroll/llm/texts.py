"""Column expressions and helpers shared by the document operators."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)

TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\p{M}]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the ``text`` cleaned by :func:`sanitize_text`."""
    return documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def extract_terms(text: Column) -> Column:
    """Split text into lowercase alphanumeric terms."""
    return array_remove(split(lower(text), _TERM_SEPARATOR_PATTERN), "")


def joined_terms(text: Column) -> Column:
    """Return the :func:`extract_terms` result joined by spaces, without allocating each term.

    The pattern has a fast path for ``a`` to ``z`` and leaves single spaces unchanged.
    """
    separator_pattern = (
        rf"[[^a-z]&&[^\p{{L}}\p{{N}}\p{{M}}]](?:{_TERM_SEPARATOR_PATTERN}|(?<! ))"
    )
    return trim(regexp_replace(lower(text), separator_pattern, " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def apply_edits(
    documents: DataFrame, edits: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Set ``text`` to ``edit_fn(text, edit)`` for documents with an ``edit`` for their ``doc_id``.

    All other rows and columns are unchanged.
    """
    joined = documents.select("doc_id", struct("*").alias("row")).join(
        edits, "doc_id", "left"
    )
    text, edit = col("row.text"), col("edit")
    edited = when(edit.isNull(), text).otherwise(edit_fn(text, edit))
    return joined.select(col("row").withField("text", edited).alias("row")).select(
        "row.*"
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
