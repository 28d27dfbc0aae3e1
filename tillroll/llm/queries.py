"""Corpus operators exposed as ``(spark, data_dir)`` queries over the following Parquet tables.

``documents``
    ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``embeddings``
    ``vec_id`` and ``embedding``, an array of floats.
``pages``
    ``page_id``, ``url`` and ``html``.

Large outputs, such as token ids, are reported as digests so that runs can be compared.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_overlap,
    col,
    collect_list,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.llm import (
    credentials,
    language,
    lines,
    minhash,
    packing,
    pieces,
    privacy,
    quality,
    search,
    templates,
)
from tillroll.llm.starter_findings import generate_starter_findings
from tillroll.llm.texts import resolve_tokenizer_path
from tillroll.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def word_vocabulary() -> packing.Vocabulary:
    """Load the vocabulary used for sequence packing. Id 1 is the end-of-document token."""
    return packing.Vocabulary.read(
        resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, by_words=True
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one third ``held_out`` to measure accuracy."""
    documents = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train(documents.filter(~is_held_out))
    return language.identify(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches for every 50th embedding, using fixed point with 8 fractional bits."""

    def to_fixed_point(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return when(F.abs(scaled) < math.inf, floor(scaled))

    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", transform("embedding", to_fixed_point).alias("vector")
    )
    return search.top_k(
        search.build_approximation_files(vectors),
        vectors.filter("vec_id % 50 = 0"),
        k=5,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in 2,048-token sequences and its token id checksum."""
    chunks = packing.tokenize_and_split(
        read_documents(spark, data_dir), word_vocabulary()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_tightly(
        chunks, columns=["doc_id", "start", "length", checksum, "doc_tokens"]
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate secret in the documents, with its value digest and classification."""
    scanner = credentials.train(generate_starter_findings(spark))
    digest = sha2("value", 256).alias("value_sha256")
    return credentials.scan(
        read_documents(spark, data_dir), scanner, path="source"
    ).select("doc_id", "start", "end", "kind", digest, "score", "is_secret")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of those PII spans, and all its spans."""
    documents = read_documents(spark, data_dir)
    kinds = [detector.kind for detector in privacy.DETECTORS]
    span_struct = struct(
        array_position(lit([*kinds, privacy.TERM_KIND]), col("kind")),
        "start",
        "kind",
        concat_ws(":", "kind", "start", "end").alias("label"),
    )
    grouped_spans = privacy.find_spans(documents).groupBy("doc_id")
    doc_spans = grouped_spans.agg(sort_array(collect_list(span_struct)).alias("found"))

    def get_labels(*selected_kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*selected_kinds))[
            "label"
        ]

    counts = (
        zeroifnull(array_size(get_labels(k))).cast("long").alias(f"n_{k}")
        for k in kinds
    )
    return (
        documents.select("doc_id")
        .join(doc_spans, "doc_id", "left")
        .select(
            "doc_id",
            *counts,
            sha2(concat_ws(",", get_labels(*kinds)), 256).alias("base_sha256"),
            concat_ws(",", "found.label").alias("spans"),
        )
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = pieces.PieceModel(resolve_tokenizer_path("piece_bpe_32k.model"))
    return pieces.decode(
        pieces.encode(read_documents(spark, data_dir), model), model
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def without_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    texts = read_documents(spark, data_dir).select(
        "doc_id", "text", length("text").alias("before")
    )
    return lines.remove_duplicate_lines(texts).selectExpr(
        "doc_id", "text", "bigint(zeroifnull(before - length(text))) AS removed_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    return minhash.near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.8
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics and its ``base_failed`` and ``kept`` flags."""
    base_rule_names = lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
        concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return templates.extract_main_text(pages).withColumn(
        "n_chars", length("text").cast("long")
    )
