"""Helpers for building test documents. All generated text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support import get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 345 !!!",
    "  Two  spaces\tand a tab \r\n\r\nend ",
    "İstanbul ΟΔΟΣ straße é no break line",
    "見本 🎁🎁 \U0010fffd \x00 � ▁ <s> <|endoftext|> it's",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row edit node content component bucket sketch copies count size kept score start end length ids
    piece term kind value verdict words place path host token rank lane block _piece _word
    """.split()


def prose(n_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate a text of random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def replace_random_words(text, n_edits, seed):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = prose(1, f"{seed}/{index}")
    return " ".join(words)


def documents(spark, texts, **extra_columns):
    """Build a documents DataFrame with IDs from 0 and columns that clash with internal names."""
    columns = {"doc_id": pa.array(range(len(texts)), pa.int64())}
    columns |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
