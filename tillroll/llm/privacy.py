"""Personal data, and the terms that give it away, found with built-in functions only.

Patterns find the protected entities. Hiding those is not enough where a rare name or place beside
one identifies it just as well. Following Sánchez and Batet, "C-sanitized: A Privacy Model for
Document Redaction and Sanitization", 2016, a term discloses the share ``PMI(entity; term) /
IC(entity)`` of an entity's information, estimated from co-occurrence in the whole corpus. A term
over the threshold is generalised to its first letters, or removed if even those disclose too much.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    desc,
    element_at,
    explode,
    expr,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    log2,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from tillroll.llm.sieve import prefilter_by_key_hash
from tillroll.llm.texts import (
    TERM_PATTERN,
    select_id_and_text,
    let,
    apply_edits,
    extract_terms,
)
from tillroll.operators import skew
from tillroll.storage.scratch import release_shuffles, spool

TERM_KIND = "term"
GENERALISED_PREFIX_LENGTH = 3


@dataclass(frozen=True)
class Detector:
    """The leftmost, non-overlapping matches of a pattern, as far as they are valid.

    Texts in which the cheap pattern ``hint`` does not occur are not searched.
    """

    kind: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = isnotnull


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (place % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    digits = regexp_replace(value, "[^0-9]", "")
    products = transform(split(reverse(digits), ""), weighted)
    luhn_sum = aggregate(products, lit(0), lambda so_far, product: so_far + product)
    return length(digits).between(16, 19) & (luhn_sum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]")).between(8, 15)


# Look-behinds and possessive quantifiers change no match. They keep long runs of letters or digits
# from taking quadratic time or overflowing the stack.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip_address
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone),
)


def named_entity_detector(names: Sequence[str], kind: str = "entity") -> Detector:
    """A detector that protects these names or phrases, as whole words in any letter case."""
    quoted = (r"\Q" + name.replace(r"\E", r"\E\\E\Q") + r"\E" for name in names if name)
    choices = "|".join(sorted(quoted, key=len, reverse=True)) or "(?!)"
    return Detector(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{choices})(?![\p{{L}}\p{{N}}])"
    )


def find_spans(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_disclosure: float = 0.9,
    window: int = 5,
    min_contexts: int = 3,
) -> DataFrame:
    """What to hide: ``doc_id``, ``kind``, ``start``, ``end`` in code points, and ``replacement``.

    Every match of a detector is a span, even where kinds overlap. A term is scored for an entity
    if it stands within ``window`` terms of it. From ``max_disclosure`` on it is a span of kind
    ``term`` throughout the documents in which it does so. If it does so in ``min_contexts``
    differently worded places, that is no chance and it is a span in all documents.

    Texts of any length are searched whole; null and empty ones have no spans. Copies count as
    documents but not as different places. A row repeated with its id gives its spans once.
    """
    texts = select_id_and_text(documents)
    found = concat(
        *(_mentions(col("text"), detector, window) for detector in detectors)
    )
    mentions = spool(texts.select("doc_id", inline(found)))
    nearby = mentions.select(
        "doc_id",
        "entity",
        xxhash64("context").alias("place"),
        explode("context").alias("term"),
    )
    revealing = skew.store_summary(
        compute_disclosure_scores(texts, mentions, nearby).filter(
            col("disclosure") >= max_disclosure
        ),
        ["entity", "term"],
        "together",
    )
    release_shuffles(documents.sparkSession)

    must_go = (col("general_disclosure") >= max_disclosure).alias("must_go")
    targets = revealing.join_onto(nearby).select("doc_id", "term", must_go)
    established = skew.store_summary(
        revealing.rows.filter(col("places") >= min_contexts)
        .groupBy("term")
        .agg(bool_or(must_go).alias("must_go"), F.max("with_term").alias("with_term")),
        ["term"],
        "with_term",
    )
    if established.count:
        elsewhere = established.join_onto(
            prefilter_by_key_hash(_document_terms(texts), established.rows, "term")
        )
        targets = targets.union(elsewhere.select(targets.columns))
    targets = spool(
        targets.groupBy("doc_id", "term").agg(bool_or("must_go").alias("must_go"))
    )

    label = concat(lit("["), upper("kind"), lit("]")).alias("replacement")
    spans = mentions.select("doc_id", "kind", "start", "end", label).union(
        _term_spans(texts, targets)
    )
    is_term = col("kind") == TERM_KIND
    covered_to = F.max(when(~is_term, col("end")).otherwise(0))
    return (
        spans.withColumn(
            "covered_to", covered_to.over(Window.partitionBy("doc_id").orderBy("start"))
        )
        .filter(~is_term | (col("end") > col("covered_to")))
        .drop("covered_to")
        .distinct()
    )


def sanitise(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """All rows and columns, with each span of ``text`` replaced. Null texts stay null.

    A span inside another disappears with it; of two that overlap, both replacements are written.
    """
    order = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    edits = (
        spans.withColumn("resume", coalesce(before, lit(0)))
        .filter(col("end") > col("resume"))
        .groupBy("doc_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(end, start, resume, replacement))) AS edit"
            )
        )
    )

    def replace(text: Column, edit: Column) -> Column:
        def spliced(characters: Column) -> Column:
            def between(start: Column, end: Column) -> Column:
                return concat_ws(
                    "", F.slice(characters, start + 1, greatest(end - start, lit(0)))
                )

            parts = transform(
                edit,
                lambda own: concat(
                    between(own["resume"], own["start"]), own["replacement"]
                ),
            )
            return concat_ws(
                "", parts, between(element_at(edit, -1)["end"], F.size(characters))
            )

        return let(split(make_valid_utf8(text), ""), spliced)

    return apply_edits(documents, edits, replace)


def compute_disclosure_scores(
    texts: DataFrame, mentions: DataFrame, nearby: DataFrame
) -> DataFrame:
    """For each ``entity`` and ``term`` near it, what the term and its general form disclose.

    All counts are of whole documents, joint ones too: an entity and a term are together wherever
    one document has both. A general form counts once for each of its terms in a document.
    """
    general = substring("term", 1, GENERALISED_PREFIX_LENGTH).alias("general")
    vocabulary = skew.store_summary(
        _document_terms(texts).groupBy("term").agg(F.count("*").alias("with_term")),
        ["term"],
        "with_term",
    )
    near = spool(
        nearby.groupBy("entity", "term", general).agg(
            count_distinct("place").alias("places")
        )
    )
    held = mentions.select("doc_id", "entity").distinct()
    uses = spool(
        _document_terms(prefilter_by_key_hash(texts, mentions, "doc_id")).distinct()
    )
    both = skew.tiled_join(held, uses, ["doc_id"]).select("entity", "term", general)
    joint = spool(
        prefilter_by_key_hash(both, near, "entity", "general")
        .groupBy("entity", "term", "general")
        .agg(F.count("*").alias("together"))
    )
    pairs = spool(vocabulary.join_onto(near.join(joint, ["entity", "term", "general"])))
    forms = vocabulary.rows.groupBy(general).agg(
        F.sum("with_term").alias("with_general")
    )
    entities = mentions.groupBy("entity").agg(
        count_distinct("doc_id").alias("with_entity")
    )
    general_pairs = joint.groupBy("entity", "general").agg(
        F.sum("together").alias("general_together")
    )
    pairs = skew.lookup_join(pairs, forms, ["general"], "with_general")
    pairs = skew.lookup_join(pairs, entities, ["entity"], "with_entity")
    pairs = skew.lookup_join(
        pairs, general_pairs, ["entity", "general"], "general_together"
    )

    information = log(lit(texts.count()) / col("with_entity"))

    def disclosed(together: str, alone: str) -> Column:
        return try_divide(information + log(col(together) / col(alone)), information)

    return pairs.withColumns(
        {
            "disclosure": disclosed("together", "with_term"),
            "general_disclosure": disclosed("general_together", "with_general"),
        }
    )


def _document_terms(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", explode(array_distinct(extract_terms(col("text")))).alias("term")
    )


def _term_spans(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Every place at which a document has one of its target terms."""
    touched = prefilter_by_key_hash(texts, targets, "doc_id").join(
        targets.select("doc_id"), "doc_id", "left_semi"
    )
    words = touched.select("doc_id", inline(_matches(col("text"), TERM_PATTERN)))
    general = concat(substring("value", 1, GENERALISED_PREFIX_LENGTH), lit("*"))
    is_removed = col("must_go") | (length("value") <= GENERALISED_PREFIX_LENGTH)
    replacement = when(is_removed, "[TERM]").otherwise(general)
    return (
        prefilter_by_key_hash(
            words.withColumn("term", lower("value")), targets, "doc_id", "term"
        )
        .join(targets, ["doc_id", "term"])
        .select("doc_id", lit(TERM_KIND), "start", "end", replacement)
    )


def _mentions(text: Column, detector: Detector, window: int) -> Column:
    """A detector's valid matches, each with a hash of its entity and the terms around it."""

    def mention(match: Column, words: Column) -> Column:
        def last_of(count: Column) -> Column:
            size = least(count, lit(window))
            return reverse(F.slice(words, count - size + 1, size))

        before = let(
            _partition_point(words, lambda word: word["end"] <= match["start"]), last_of
        )
        passed = _partition_point(words, lambda word: word["start"] < match["end"])
        around = concat(before, F.slice(words, passed + 1, window))
        context = array_distinct(transform(around, lambda word: lower(word["value"])))
        return struct(
            lit(detector.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            xxhash64(lit(detector.kind), lower(match["value"])).alias("entity"),
            context.alias("context"),
        )

    def mentions(matches: Column) -> Column:
        def among(words: Column) -> Column:
            return transform(matches, lambda match: mention(match, words))

        return when(
            F.size(matches) > 0, let(_matches(text, TERM_PATTERN), among)
        ).otherwise(array())

    valid = F.filter(
        _matches(text, detector.pattern), lambda own: detector.is_valid(own["value"])
    )
    return when(text.rlike(detector.hint), let(valid, mentions)).otherwise(array())


def _partition_point(items: Column, holds: Callable[[Column], Column]) -> Column:
    """How many items meet a condition that holds up to some place and no further, by halving."""

    def step(count: Column, power: Column) -> Column:
        further = count + call_function("shiftleft", lit(1), power)
        return when(holds(get(items, further - 1)), further).otherwise(count)

    return aggregate(
        sequence(log2(F.size(items) + 1).cast("int"), lit(0)), lit(0), step
    )


def _matches(text: Column, pattern: str) -> Column:
    """Each match's ``value``, ``start`` and ``end``."""

    def located(parts: Column) -> Column:
        values, gaps = parts[0], parts[1]
        steps = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return transform(
            _prefix_sums(steps),
            lambda end, at: struct(
                values[at].alias("value"),
                (end - length(values[at])).alias("start"),
                end.alias("end"),
            ),
        )

    return let(
        array(regexp_extract_all(text, lit(pattern), 0), split(text, pattern)), located
    )


def _prefix_sums(numbers: Column) -> Column:
    """Prefix sums by doubling, in log n sweeps; appending them one by one would copy n times."""

    def sweep(sums: Column, power: Column) -> Column:
        reach = call_function("shiftleft", lit(1), power)
        return transform(
            sums, lambda own, at: own + coalesce(get(sums, at - reach), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(F.size(numbers) + 1).cast("int")), numbers, sweep
    )
