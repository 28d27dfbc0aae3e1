"""Extract the main text of web pages by inferring each host's template from equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003. A token is an
element or a text block, identified by its path. Tokens with the same occurrence count on every page
of a host form an equivalence class. A class is valid if it is frequent, consistently ordered and
nested in one other class. The valid classes form the template, and its variable parts are slots.
The article is the slot with the most novel text per page, together with the surrounding prose.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lower,
    regexp_extract,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from tillroll.llm.batches import slice_batches
from tillroll.llm.markup import PROSE_TAGS, Block, Page, Role
from tillroll.llm.texts import sanitize_text
from tillroll.operators import skew
from tillroll.storage.scratch import release_shuffles, spool

# A class on this many pages is frequent regardless of host size. On small hosts, two pages suffice.
MIN_PAGES = 4
# A class on less than this fraction of its host's pages may be a layout or a duplicated article.
RARE_SHARE = 0.05
# A class is ordered if at least this fraction of its pages have its tokens in the same order.
MIN_ORDERED = 0.9
# Identical text on fewer pages than this may be coincidental and is excluded from the template.
MIN_TEXT_PAGES = 4
# Pages per chunk in the skew join between a layout's pages and its template.
PAGES_PER_PIECE = 200
# Broadcast threshold on the total number of template tokens (about 20 MB per worker).
MAX_BROADCAST_TOKENS = 100_000

_TEXTS = "page_id long, url string, text string"
_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]+)"
# Tags that repeat within an article without being records, and tags too small to hold an article.
_ARTICLE_TAGS = PROSE_TAGS - {"li"} | {"section"}
_LEAF_TAGS = PROSE_TAGS - {"td"}
_TOKENS = {
    "host": pa.int64(),
    "page_id": pa.int64(),
    "token": pa.int64(),
    "parent": pa.int64(),
    "is_text": pa.bool_(),
    "count": pa.int64(),
    "first": pa.int64(),
    "chars": pa.int64(),
}


class _SlotStats(NamedTuple):
    """An element's novel characters per page, their share of its text, and record/rare flags."""

    fresh_chars: float
    novelty: float
    is_record: bool
    is_rare: bool = False


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each page's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages are never truncated. A page that is null, empty or has no article yields
    empty text. If the URL is null or the host has no template, only the page's own markup is used.
    Ties between slots go to the first. Duplicate rows are preserved. ``templates`` may come from an
    earlier crawl; by default they are inferred from ``pages``.

    Pages are shuffled once if the templates are too large to broadcast, and otherwise not at all.
    """
    occurrences = _token_occurrences(pages) if templates is None else None
    templates = _infer_from_occurrences(occurrences) if templates is None else templates
    entries = templates.select(
        "token", "pages", struct("token", *_SlotStats._fields).alias("entry")
    )
    entries = skew.store_summary(entries, ["token"], "pages")
    release_shuffles(pages.sparkSession)
    if entries.count <= min(MAX_BROADCAST_TOKENS, skew.MAX_BROADCAST_ROWS):
        slots = {row[0]: row[1:] for row in entries.rows.select("entry.*").collect()}
        broadcast_slots = pages.sparkSession.sparkContext.broadcast(slots)
        return _with_host(pages).mapInArrow(
            partial(_extract_with_shared_templates, broadcast_slots), _TEXTS
        )

    layouts, layout_templates = _group_by_layout(
        _token_occurrences(pages) if occurrences is None else occurrences, entries
    )
    release_shuffles(pages.sparkSession)
    keyed_pages = _with_host(pages).withColumn("page", _page_key())
    return keyed_pages.join(
        layout_templates.join_onto(layouts), "page", "left"
    ).mapInArrow(_extract_articles, _TEXTS)


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return each ``token`` of a valid ``class`` per ``host``, with its enclosing ``outer_class``.

    Element tokens also carry their slot statistics. ``is_record`` marks classes that have several
    elements and repeat within their outer class, such as comments and teasers.
    """
    return _infer_from_occurrences(_token_occurrences(pages))


def _token_occurrences(pages: DataFrame) -> DataFrame:
    schema = ", ".join(
        f"{name} {'boolean' if name == 'is_text' else 'long'}" for name in _TOKENS
    )
    pages_with_host = _with_host(pages).filter("host IS NOT NULL").drop("url")
    return spool(pages_with_host.mapInArrow(_tokenise, schema))


def _page_key() -> Column:
    return xxhash64("host", "page_id")


def _group_by_layout(
    occurrences: DataFrame, entries: skew.KeySummary
) -> tuple[DataFrame, skew.KeySummary]:
    """Return the ``layout`` of each ``page`` and the ``template`` subset for each layout.

    Pages share a layout if they contain the same template tokens. A subset is therefore never
    larger than a page, regardless of how many layouts a host has.
    """
    page_layouts = spool(
        entries.join_onto(occurrences.select("token", _page_key().alias("page")))
        .groupBy("page")
        .agg(sort_array(collect_set("token")).alias("tokens"))
        .withColumn("layout", xxhash64("tokens"))
    )
    layout_tokens = page_layouts.groupBy("layout", "tokens").count()
    layout_templates = (
        entries.join_onto(
            layout_tokens.selectExpr("layout", "count", "explode(tokens) AS token")
        )
        .groupBy("layout", "count")
        .agg(collect_list("entry").alias("template"))
    )
    return page_layouts.drop("tokens"), skew.store_summary(
        layout_templates, ["layout"], "count", PAGES_PER_PIECE
    )


def _infer_from_occurrences(occurrences: DataFrame) -> DataFrame:
    # Reduce each occurrence vector to a sum of hashes to avoid collecting a host's pages together.
    tokens = spool(
        occurrences.groupBy("host", "token", "parent", "is_text").agg(
            xxhash64("host", expr("sum(xxhash64(page_id, count) >> 20)")).alias(
                "class"
            ),
            count("*").alias("pages"),
            F.sum("count").alias("count"),
            F.max("chars").alias("chars"),
        )
    )
    hosts = tokens.filter("parent IS NULL").selectExpr("host", "pages AS host_pages")
    shared_tokens = skew.lookup_join(
        tokens.filter("pages > 1"), hosts, ["host"], "host_pages"
    )
    shared_tokens = shared_tokens.withColumn(
        "is_rare", col("pages") < RARE_SHARE * col("host_pages")
    )
    frequent_tokens = skew.store_summary(
        shared_tokens.filter(~col("is_rare") | (col("pages") >= MIN_PAGES)),
        ["token"],
        "pages",
    )
    release_shuffles(occurrences.sparkSession)
    token_positions = frequent_tokens.join_onto(
        occurrences.select("token", "page_id", "first")
    )
    slots = (
        tokens.filter("is_text")
        .groupBy(col("parent").alias("token"))
        .agg(F.sum("chars").alias("new_chars"), expr("sum(chars * count) AS all_chars"))
    )
    return (
        frequent_tokens.rows.filter(~col("is_text") | (col("pages") >= MIN_TEXT_PAGES))
        .join(_nested_classes(frequent_tokens.rows), "class")
        .join(_ordered_classes(token_positions), "class")
        .join(slots, "token", "left")
        .selectExpr(
            "host",
            "host_pages",
            "token",
            "pages",
            "is_text",
            "class",
            "outer_class",
            "is_record",
            "is_rare",
            "zeroifnull(new_chars / pages) AS fresh_chars",
            "coalesce(try_divide(new_chars, all_chars), 1) AS novelty",
        )
    )


def _nested_classes(frequent_tokens: DataFrame) -> DataFrame:
    """Return classes that have elements, all nested in each other or in a single outer class."""
    elements = frequent_tokens.filter("NOT is_text")
    parents = elements.selectExpr(
        "token AS parent", "class AS outer_class", "count / pages AS outer_rate"
    )
    outer = expr("if(outer_class = class, NULL, struct(outer_class, outer_rate))")
    return (
        elements.withColumn("parent", coalesce("parent", "token"))
        .join(parents, "parent")
        .groupBy("class")
        .agg(
            F.min(outer).alias("least"),
            F.max(outer).alias("greatest"),
            count("*").alias("n_elements"),
            expr("max(count / pages) AS rate"),
        )
        .filter("least <=> greatest")
        .selectExpr(
            "class",
            "least.outer_class",
            "n_elements > 1 AND rate > coalesce(least.outer_rate, 1) AS is_record",
        )
    )


def _ordered_classes(occurrences: DataFrame) -> DataFrame:
    """Return classes whose tokens appear in the same order on nearly all of their pages."""
    order_hash = xxhash64(sort_array(collect_list(struct("first", "token")))["token"])
    return (
        occurrences.groupBy("class", "page_id")
        .agg(order_hash.alias("order"))
        .groupBy("class", "order")
        .count()
        .groupBy("class")
        .agg((F.max("count") >= MIN_ORDERED * F.sum("count")).alias("is_ordered"))
        .filter("is_ordered")
        .select("class")
    )


def _with_host(pages: DataFrame) -> DataFrame:
    hostname = regexp_extract(lower(trim("url")), _HOST, 1)
    return pages.select(
        when(hostname != "", xxhash64(hostname)).alias("host"),
        col("page_id").cast("long"),
        "url",
        sanitize_text("html").alias("html"),
    )


def _parse(batch: pa.RecordBatch) -> Iterator[Page]:
    for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
        yield Page(str(host), html)


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        rows = []
        keys = zip(batch["host"].to_pylist(), batch["page_id"].to_pylist())
        for key, page in zip(keys, _parse(batch)):
            for role in page.roles if page.blocks else []:
                parent = role.parent and role.parent.token
                rows.append(
                    (*key, role.token, parent, False, role.count, role.first, 0)
                )
            blocks_by_token: dict[int, list[Block]] = {}
            for block in page.blocks:
                blocks_by_token.setdefault(block.token, []).append(block)
            for blocks in blocks_by_token.values():
                token, role, first, _, chars = blocks[0]
                rows.append((*key, token, role.token, True, len(blocks), first, chars))
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_TOKENS)))


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        texts, templates = [], {}
        layouts = batch["layout"].to_pylist()
        for layout, entries, page in zip(layouts, batch["template"], _parse(batch)):
            if layout not in templates:
                templates[layout] = {
                    entry.pop("token"): _SlotStats(**entry)
                    for entry in entries.as_py() or []
                }
            texts.append(
                "\n".join(
                    block.text
                    for block in _select_article_blocks(page, templates[layout])
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_with_shared_templates(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like :func:`_extract_articles`, but look up tokens in a broadcast of all hosts' templates."""
    slots = shared.value
    for batch in slice_batches(batches, "html"):
        texts = []
        for page in _parse(batch):
            tokens = (node.token for node in (*page.roles, *page.blocks))
            template = {
                token: _SlotStats(*slots[token]) for token in tokens if token in slots
            }
            texts.append(
                "\n".join(
                    block.text for block in _select_article_blocks(page, template)
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _select_article_blocks(page: Page, template: dict[int, _SlotStats]) -> list[Block]:
    """Return the top-scoring slot's blocks, the surrounding prose and the preceding headline."""
    slots = _slot_stats_by_role(page, template)
    lineages = {block.role: block.role.lineage() for block in page.blocks}

    def score_slot(role: Role) -> float:
        in_content_tag = any(
            r.tag in ("article", "main") and r.count == 1 for r in lineages[role]
        )
        in_record = any(slots[r].is_record for r in lineages[role])
        weight = (10 if in_content_tag else 1) * (
            0.05 if in_record or role.tag == "h1" else 1
        )
        return weight * slots[role].fresh_chars

    candidates = [
        role
        for role, lineage in lineages.items()
        if not any(r.is_furniture for r in lineage)
    ]
    if not candidates or not score_slot(body := max(candidates, key=score_slot)):
        return []
    if not slots[body].is_rare and _is_duplicated_article(page, body, template):
        return _select_article_blocks(
            page, {token: slot for token, slot in template.items() if not slot.is_rare}
        )
    container = _find_article_container(body)
    novelty = slots[body].novelty

    def is_boilerplate(role: Role) -> bool:
        return slots[role].novelty <= novelty / 2

    def is_article_block(block: Block) -> bool:
        # If the article itself repeats, the pages are duplicates and shared text is not template.
        if container not in lineages[block.role] or (
            block.token in template and novelty > 0.5
        ):
            return False
        branch_roles = [
            role for role in lineages[block.role] if role not in lineages[body]
        ]
        if not branch_roles or block.role.tag == "h1":
            return True
        if any(
            role.is_furniture for role in branch_roles
        ) or 4 * block.unlinked_chars < len(block.text):
            return False
        is_prose = all(
            role.tag in PROSE_TAGS and not role.names for role in branch_roles
        )
        return is_prose or not (
            is_boilerplate(block.role) or any(slots[r].is_record for r in branch_roles)
        )

    blocks = list(filter(is_article_block, page.blocks))
    if not blocks or any(block.role.tag == "h1" for block in blocks):
        return blocks
    headlines = [
        block
        for block in page.blocks
        if block.role.tag == "h1" and block.first < blocks[0].first
        if block.role in candidates
        and block.unlinked_chars
        and not is_boilerplate(block.role)
    ]
    return headlines[-1:] + blocks


def _is_duplicated_article(
    page: Page, body: Role, template: dict[int, _SlotStats]
) -> bool:
    """Check if rare classes cover most of the article, indicating duplicates and not a layout."""
    block_stats = [
        (template.get(b.token), len(b.text)) for b in page.blocks if b.role is body
    ]
    rare_chars = sum(chars for slot, chars in block_stats if slot and slot.is_rare)
    return rare_chars > sum(chars for slot, chars in block_stats if not slot)


def _slot_stats_by_role(
    page: Page, template: dict[int, _SlotStats]
) -> dict[Role, _SlotStats]:
    """Return each role's statistics from the host template, falling back to page-level values."""
    chars = dict.fromkeys(page.roles, 0)
    repeated_children = dict.fromkeys(page.roles, 0)
    for block in page.blocks:
        chars[block.role] += block.unlinked_chars
    for role in page.roles[1:]:
        repeated_children[role.parent] += role.count == role.parent.count > 1
    slots = {}
    for role in page.roles:
        slot = template.get(role.token) or _SlotStats(
            chars[role], 1.0, repeated_children[role] > 0
        )
        slots[role] = (
            slot._replace(is_record=False) if role.tag in _ARTICLE_TAGS else slot
        )
    return slots


def _find_article_container(body: Role) -> Role:
    """Return the enclosing ``article`` element, or else the innermost non-repeating container."""
    containers = [
        role
        for role in body.lineage()
        if role.count == 1 and role.tag not in _LEAF_TAGS
    ]
    return next((role for role in containers if role.tag == "article"), containers[0])
