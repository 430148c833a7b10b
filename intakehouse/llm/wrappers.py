"""Main-text extraction by wrapper induction: infer the template by comparing a host's pages.

Spark first aggregates per-slot statistics for each page shape on a host. The shapes are then
aligned into one tree by simple tree matching (Yang, 1991). A slot with constant text is template;
a slot with varying text is content if it lies within the article. Menus, ads and comments also
vary, and are distinguished from the article by markup, link density and position in the tree.
Where siblings are collapsed into one slot, its blocks are also compared individually: a block that
occurs the same number of times on every page is template.

Every page is used and parsed once. Only digests are shuffled, and alignment tasks operate on
shapes instead of pages. A host with many shapes is aligned in partitions, which are merged
recursively into one wrapper, so every slot is classified using all pages of its host.
"""

import heapq
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_digest

from intakehouse.functions.comparing import ascending
from intakehouse.llm import page_trees
from intakehouse.llm.batches import slice_texts
from intakehouse.llm.hot_keys import salted_lookup
from intakehouse.llm.page_trees import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    TEXT_TAG,
    Label,
    Node,
)
from intakehouse.llm.settings import EARLY_SHUFFLE_CLEANUP, using
from intakehouse.operators.ranking import first_per_key
from intakehouse.sources.scratch import materialize

# Minimum number of distinct pages on which article text must be identical to count as template.
MIN_PAGES = 4
# Approximate number of shapes, or partial wrappers, aligned in one group.
WRAPPER_SHAPES = 200
_MAX_BATCH_BYTES = 2 << 20
_MAX_LINK_DENSITY = 0.7
# Weight, in pages, of the wrapper-wide mean when smoothing a shape's mean slot length.
_PRIOR_PAGES = 3
# Minimum share of varying text for an element to be the article, with and without a headline.
_HEADLINED_SHARE, _DOMINANT_SHARE = 0.2, 0.6
_PROSE_TAGS = HEADING_TAGS | {
    "p",
    "blockquote",
    "pre",
    "ul",
    "ol",
    "dl",
    "figure",
    TEXT_TAG,
}
# Children of these tags are layout regions, even if they share a label.
_LAYOUT_TAGS = {"html", "body", "table", "tr"}

_SHAPE_KEY = ("host", "shape_id")
_SLOT = pa.struct(
    {"digest": pa.binary(), "chars": pa.int64(), "link_chars": pa.int64()}
)
_PARSED = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "shape_id": pa.binary(),
        "shape": pa.string(),
        "page": pa.binary(),
        "slots": pa.list_(_SLOT),
        "blocks": pa.list_(pa.struct({"slot": pa.int32(), "text": pa.string()})),
    }
)
_CONSTANTS = pa.list_(pa.struct({"text_hash": pa.int64(), "times": pa.int64()}))
_SLOT_STATS = pa.struct([("pages", pa.int64()), *_SLOT, ("constants", _CONSTANTS)])
_MEMBER = pa.struct({"shape_id": pa.binary(), "number": pa.int32()})
_MERGED = pa.schema(
    {
        "host": pa.string(),
        "shape_id": pa.binary(),
        "parts": pa.int64(),
        "shape": pa.string(),
        "slots": pa.list_(_SLOT_STATS),
        "members": pa.list_(pa.list_(_MEMBER)),
    }
)
_WRAPPERS = pa.schema(
    {
        "host": pa.string(),
        "shape_id": pa.binary(),
        "is_content": pa.list_(pa.bool_()),
        "template": pa.list_(pa.list_(pa.int64())),
    }
)


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, wrapper_shapes: int = WRAPPER_SHAPES
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Null, empty and boilerplate-only pages yield an empty
    string. URLs without a host are grouped as one host, and a host's only page is classified by
    markup alone. Duplicate rows and pages each get their text but count as one page, so a
    duplicated article is not template. Other columns are ignored; empty input gives empty output.
    """
    input_df = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    parsed = materialize(
        input_df.mapInArrow(_parse_batches, from_arrow_schema(_PARSED))
    ).select("*", _extract_host())
    with using(pages.sparkSession, EARLY_SHUFFLE_CLEANUP):
        wrappers = materialize(_induce_wrappers(parsed, min_pages, wrapper_shapes))

    def is_content(block: Column) -> Column:
        is_template = F.array_contains(
            F.col("template")[block["slot"]], F.xxhash64(block["text"])
        )
        return F.col("is_content")[block["slot"]] & ~is_template

    content = F.filter("blocks", is_content)
    return salted_lookup(parsed, wrappers, _SHAPE_KEY).select(
        "page_id", "url", F.array_join(content["text"], "\n\n").alias("text")
    )


def _induce_wrappers(
    parsed: DataFrame, min_pages: int, wrapper_shapes: int
) -> DataFrame:
    """Return per-slot ``is_content`` flags for each ``host`` and ``shape_id`` that has text.

    ``template`` lists, per slot, the hashes of blocks to drop even if the slot is content.
    """
    hashed = parsed.select(
        *_SHAPE_KEY,
        "page",
        "shape",
        "slots",
        F.transform("blocks", _hashed_block).alias("blocks"),
    )
    pages = materialize(
        first_per_key(hashed, [*_SHAPE_KEY, "page"], ascending("slots"))
    )
    slot_stats = F.struct(
        F.count("*").alias("pages"),
        F.when(
            F.min("slot.digest") == F.max("slot.digest"), F.min("slot.digest")
        ).alias("digest"),
        F.sum("slot.chars").alias("chars"),
        F.sum("slot.link_chars").alias("link_chars"),
    )
    sorted_stats = F.sort_array(F.collect_list(F.struct("number", "evidence")))[
        "evidence"
    ]
    constants = F.coalesce("constants", F.array())
    shapes = materialize(
        pages.select(*_SHAPE_KEY, F.inline(F.transform("slots", _numbered_slot)))
        .groupBy(*_SHAPE_KEY, "number")
        .agg(F.max("shape").alias("shape"), slot_stats.alias("evidence"))
        .join(_find_constant_blocks(pages), [*_SHAPE_KEY, "number"], "left")
        .withColumn("evidence", F.col("evidence").withField("constants", constants))
        .groupBy(*_SHAPE_KEY)
        .agg(F.max("shape").alias("shape"), sorted_stats.alias("slots"))
    )
    aligned = _align_slots(shapes, wrapper_shapes).groupBy(*_SHAPE_KEY)

    def classify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["shape"], _MAX_BATCH_BYTES):
                classified = [
                    shape | _classify_slots(shape, min_pages)
                    for shape in batch[row_slice].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(classified, _WRAPPERS)

    shapes_with_stats = shapes.join(
        aligned.agg(sorted_stats.alias("aligned")), list(_SHAPE_KEY)
    )
    return shapes_with_stats.mapInArrow(classify_batches, from_arrow_schema(_WRAPPERS))


def _find_constant_blocks(pages: DataFrame) -> DataFrame:
    """Return ``constants`` per slot ``number``: blocks with the same count on all of its pages."""
    shape_sizes = pages.groupBy(*_SHAPE_KEY).agg(
        F.count("*").alias("pages"), F.sum(F.size("blocks")).alias("count")
    )
    block_counts = (
        pages.select(*_SHAPE_KEY, "page", F.inline("blocks"))
        .groupBy(*_SHAPE_KEY, "page", "number", "text_hash")
        .agg(F.count("*").alias("times"))
        .groupBy(*_SHAPE_KEY, "number", "text_hash", "times")
        .agg(F.count("*").alias("holders"))
    )
    return (
        salted_lookup(
            block_counts, shape_sizes.drop("count"), _SHAPE_KEY, "inner", shape_sizes
        )
        .where(F.col("holders") >= F.col("pages"))
        .groupBy(*_SHAPE_KEY, "number")
        .agg(F.collect_list(F.struct("text_hash", "times")).alias("constants"))
    )


def _align_slots(trees: DataFrame, group_size: int) -> DataFrame:
    """Return ``evidence`` for each tree's slot ``number``, aggregated over its ``host``'s trees.

    The initial trees are shapes. Partial wrappers share their schema and are aligned recursively.
    """
    partition_counts = trees.groupBy("host").agg(
        F.ceil(F.count("*") / max(group_size, 2)).alias("parts")
    )
    merged = materialize(
        salted_lookup(trees, partition_counts, ["host"])
        .groupBy("host", F.pmod(F.xxhash64("shape_id", "parts"), "parts"))
        .applyInArrow(_align_trees, from_arrow_schema(_MERGED))
    )
    exploded = F.posexplode(F.arrays_zip(F.col("slots").alias("evidence"), "members"))
    slots = merged.select(*_SHAPE_KEY, "parts", exploded.alias("number", "slot"))
    slots = slots.select(*_SHAPE_KEY, "parts", "number", "slot.*")
    partial_wrappers = merged.where("parts > 1").drop("parts", "members")
    if not partial_wrappers.isEmpty():
        host_stats = _align_slots(partial_wrappers, group_size)
        updated_slots = (
            slots.where("parts > 1")
            .drop("evidence")
            .join(host_stats, [*_SHAPE_KEY, "number"])
        )
        slots = slots.where("parts = 1").unionByName(updated_slots)
    return slots.select("host", "evidence", F.inline("members"))


def _extract_host() -> Column:
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), pattern, 1).alias(
        "host"
    )


def _numbered_slot(slot: Column, number: Column) -> Column:
    shape = F.when(number == 0, F.col("shape")).alias("shape")
    return F.struct(number.alias("number"), slot.alias("slot"), shape)


def _hashed_block(block: Column) -> Column:
    return F.struct(
        block["slot"].alias("number"), F.xxhash64(block["text"]).alias("text_hash")
    )


def _digest(slots: Iterable[Node]) -> bytes:
    return xxh64_digest(
        "\n".join(block.text for slot in slots for block in slot.blocks).encode()
    )


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts(batch["html"].fill_null(""), _MAX_BATCH_BYTES):
            pages = [
                page | _parse_page(page["html"] or "")
                for page in batch[row_slice].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(pages, _PARSED)


def _parse_page(html: str) -> dict:
    """Parse HTML into its shape, slots, blocks and a ``page`` digest for deduplication."""
    tree = page_trees.parse_page(html)
    shape, slots, blocks = json.dumps(tree.shape), [], []
    for slot_index, slot in enumerate(tree.slots()):
        chars = sum(len(block.text) for block in slot.blocks)
        slots.append(
            (_digest([slot]), chars, sum(block.link_chars for block in slot.blocks))
        )
        blocks += ((block.number, slot_index, block.text) for block in slot.blocks)
    return {
        "shape_id": xxh64_digest(shape.encode()),
        "shape": shape,
        "page": _digest(list(tree.slots(skipping=FURNITURE)) or tree.slots()),
        "slots": slots,
        "blocks": [block[1:] for block in sorted(blocks)],
    }


@dataclass(eq=False)
class _Aligned:
    """A wrapper node with statistics aggregated across pages.

    A slot has a ``digest`` only if its text is identical on all pages. Its ``members`` are the
    source tree slots aligned to it, and its ``constants`` are the blocks shared by all pages.
    ``weight`` is the length of the varying text under a node that may belong to the article.
    """

    label: Label
    children: list["_Aligned"] = field(default_factory=list)
    pages: int = 0
    digest: bytes | None = None
    chars: float = 0
    link_chars: float = 0
    constants: list[dict] = field(default_factory=list)
    members: list[tuple[bytes, int]] = field(default_factory=list)
    weight: float = 0

    def shape(self) -> tuple:
        return self.label, *(child.shape() for child in self.children)

    def slots(self) -> Iterator["_Aligned"]:
        if self.label[0] == TEXT_TAG:
            yield self
        for child in self.children:
            yield from child.slots()

    def descendants(self) -> Iterator["_Aligned"]:
        """Yield this node and its descendants, skipping zero-weight subtrees."""
        if self.weight:
            yield self
            for child in self.children:
                yield from child.descendants()

    def holds(self, *tags: str) -> bool:
        return any(node.label[0] in tags for node in self.descendants())

    def is_container(self) -> bool:
        slot_count = sum(node.label[0] == TEXT_TAG for node in self.descendants())
        return self.label[0] not in _PROSE_TAGS and (slot_count > 1 or self.holds("p"))


def _align_trees(group: pa.Table) -> pa.Table:
    """Merge trees from one host into a wrapper that takes the first tree's ID."""
    rows = sorted(
        group.to_pylist(), key=lambda row: (-len(row["slots"]), row["shape_id"])
    )
    wrapper = _read_tree(rows[0])
    for tree in map(_read_tree, rows[1:]):
        _merge_trees(wrapper, tree, _match_trees(wrapper, tree)[1])
    merged = {
        "shape": json.dumps(wrapper.shape()),
        "slots": [vars(slot) for slot in wrapper.slots()],
        "members": [slot.members for slot in wrapper.slots()],
    }
    return pa.Table.from_pylist([rows[0] | merged], _MERGED)


def _classify_slots(shape: dict, min_pages: int) -> dict:
    """Find content slots and template blocks per shape, since a host may have several layouts."""
    tree = _read_tree(shape)
    slots = list(tree.slots())
    for slot, stats in zip(slots, shape["aligned"], strict=True):
        _apply_aligned_stats(slot, _Aligned(slot.label, **stats))
    _score_and_prune(tree, _varying_chars(tree))
    article_slots = {
        slot for node in _find_article_nodes(tree) for slot in _article_slots(node)
    }
    is_content = [
        slot in article_slots and (slot.digest is None or slot.pages < min_pages)
        for slot in slots
    ]
    template = [
        [
            block["text_hash"]
            for block in slot.constants
            if is_content_slot and slot.pages >= min_pages
        ]
        for slot, is_content_slot in zip(slots, is_content)
    ]
    return {"is_content": is_content, "template": template}


def _apply_aligned_stats(slot: _Aligned, aligned: _Aligned) -> None:
    """Copy the wrapper's variation stats to a slot and convert its length sums to smoothed means."""
    prior_weight = _PRIOR_PAGES / aligned.pages
    smoothed_pages = slot.pages + _PRIOR_PAGES
    slot.chars = (slot.chars + prior_weight * aligned.chars) / smoothed_pages
    slot.link_chars = (
        slot.link_chars + prior_weight * aligned.link_chars
    ) / smoothed_pages
    slot.digest, slot.pages, slot.constants = (
        aligned.digest,
        aligned.pages,
        aligned.constants,
    )


def _read_tree(row: dict) -> _Aligned:
    return _build_tree(
        json.loads(row["shape"]), row["shape_id"], enumerate(row["slots"])
    )


def _build_tree(
    shape: list, shape_id: bytes, slots: Iterator[tuple[int, dict]]
) -> _Aligned:
    label, *children = shape
    if label[0] == TEXT_TAG:
        slot_index, stats = next(slots)
        return _Aligned(tuple(label), members=[(shape_id, slot_index)], **stats)
    return _Aligned(
        tuple(label), [_build_tree(child, shape_id, slots) for child in children]
    )


def _match_trees(left: _Aligned, right: _Aligned) -> tuple[int, tuple]:
    """Run simple tree matching on two nodes with the same label; identical text scores double.

    Returns the best score and the matched child pairs as a linked list in reverse order. Each
    entry holds both child indexes, the matches within that pair's subtrees, and the next entry.
    """
    # Wrappers of many shapes are wide, so children whose label the other side lacks are skipped.
    shared_labels = {child.label for child in left.children} & {
        child.label for child in right.children
    }
    left_children, right_children = (
        [
            (index, child)
            for index, child in enumerate(node.children)
            if child.label in shared_labels
        ]
        for node in (left, right)
    )
    curr_row: list[tuple[int, tuple]] = [(0, ())] * (len(right_children) + 1)
    for i, left_child in left_children:
        prev_row, curr_row = curr_row, [(0, ())]
        for col, (j, right_child) in enumerate(right_children):
            best = max(prev_row[col + 1], curr_row[col], key=lambda option: option[0])
            if left_child.label == right_child.label:
                score, child_matches = _match_trees(left_child, right_child)
                if prev_row[col][0] + score > best[0]:
                    best = (
                        prev_row[col][0] + score,
                        (i, j, child_matches, prev_row[col][1]),
                    )
            curr_row.append(best)
    same_text = left.digest is not None and left.digest == right.digest
    return curr_row[-1][0] + 1 + same_text, curr_row[-1][1]


def _merge_trees(target: _Aligned, source: _Aligned, matches: tuple) -> None:
    """Merge ``source`` into ``target``: combine matched nodes' stats and insert unmatched nodes."""
    target.pages += source.pages
    target.chars += source.chars
    target.link_chars += source.link_chars
    target.members += source.members
    target.digest = target.digest if target.digest == source.digest else None
    source_constants = {tuple(block.values()) for block in source.constants}
    target.constants = [
        block for block in target.constants if tuple(block.values()) in source_constants
    ]
    target_end = len(target.children)
    source_end = len(source.children)
    while matches:
        i, j, child_matches, matches = matches
        _merge_trees(target.children[i], source.children[j], child_matches)
        _insert_unmatched_nodes(
            target, slice(i + 1, target_end), source.children[j + 1 : source_end]
        )
        target_end, source_end = i, j
    _insert_unmatched_nodes(target, slice(target_end), source.children[:source_end])


def _insert_unmatched_nodes(
    node: _Aligned, gap: slice, unmatched: list[_Aligned]
) -> None:
    """Merge nodes by label when no page defines their order, so partial wrappers agree on it."""
    node.children[gap] = heapq.merge(
        unmatched, node.children[gap], key=lambda child: child.label
    )


def _varying_chars(node: _Aligned) -> float:
    if node.children:
        return sum(map(_varying_chars, node.children))
    return 0 if node.digest is not None and node.pages > 1 else node.chars


def _score_and_prune(node: _Aligned, page_weight: float) -> None:
    """Aggregate statistics bottom-up and prune boilerplate and link lists."""
    if node.label[0] == TEXT_TAG:
        node.weight = _varying_chars(node)
        return
    for child in node.children:
        _score_and_prune(child, page_weight)
    node.chars = sum(child.chars for child in node.children)
    node.link_chars = sum(child.link_chars for child in node.children)
    node.weight = sum(child.weight for child in node.children)
    tag, name, kind = node.label
    is_link_list = (
        tag in ("ul", "ol", "div") and node.link_chars > _MAX_LINK_DENSITY * node.chars
    )
    if kind == FURNITURE or is_link_list and not node.holds("h1", "p"):
        # Some sites wrap the whole page in a form, or name the page container after the sidebar.
        is_page_container = node.holds("p") and (
            tag == "form" or node.holds("h1", "main")
        )
        if is_page_container and 2 * node.weight > page_weight:
            node.label = (tag, name, page_trees.PLAIN)
        else:
            node.children, node.chars, node.link_chars, node.weight = [], 0, 0, 0


def _find_article_nodes(wrapper: _Aligned) -> list[_Aligned]:
    """Return the element containing the article, plus any headlines outside it."""
    marked_articles = [
        node for node in wrapper.descendants() if node.label[2] == ARTICLE
    ]
    region = max(
        marked_articles, key=lambda node: (node.holds("h1"), node.weight), default=None
    )
    headings = []
    if not region or not (
        region.holds("h1") or region.weight >= _HEADLINED_SHARE * wrapper.weight
    ):
        region = wrapper
        while child := _find_article_child(region):
            preceding = region.children[: region.children.index(child)]
            headings += [
                node
                for node in preceding
                if node.weight and node.label[0] in HEADING_TAGS
            ]
            region = child
    return (
        [region]
        if region.holds("h1")
        else [region, *headings, *_find_headlines(wrapper)]
    )


def _find_article_child(region: _Aligned) -> _Aligned | None:
    """Return the child containing the whole article, or None if there is none."""
    candidates = [
        child
        for child in region.children
        if child.weight
        and child.label[2] != HEADER
        and child.label[0] not in HEADING_TAGS
    ]
    containers = [c for c in candidates if c.is_container()]
    total_weight = sum(c.weight for c in candidates)
    if not containers or any(node.label[:2] == ("p", "") for node in candidates):
        return None
    for node in containers:
        if (
            node.holds("h1")
            and node.holds("p")
            and node.weight >= _HEADLINED_SHARE * total_weight
        ):
            return node
    heaviest = max(containers, key=lambda node: node.weight)
    has_prose_sibling = any(node.label[0] in _PROSE_TAGS for node in candidates)
    same_label_count = sum(node.label == heaviest.label for node in containers)
    is_section = same_label_count > 1 and (
        heaviest.label[0] == "section" or region.label[0] not in _LAYOUT_TAGS
    )
    if (
        heaviest.weight < _DOMINANT_SHARE * total_weight
        or has_prose_sibling
        or is_section
    ):
        return None
    return heaviest


def _find_headlines(node: _Aligned) -> Iterator[_Aligned]:
    if node.label[0] == "h1" and node.weight:
        yield node
    elif node.label[2] != HEADER:
        for child in node.children:
            yield from _find_headlines(child)


def _article_slots(
    node: _Aligned, parent_tag: str = "", in_header: bool = False
) -> Iterator[_Aligned]:
    """Yield the slots under a node, keeping only headings from the article's own header."""
    tag, _, kind = node.label
    if kind == HEADER and parent_tag in ("html", "body"):
        return
    in_header = (in_header or kind == HEADER) and tag not in HEADING_TAGS
    if tag == TEXT_TAG and not in_header:
        yield node
    for child in node.children:
        yield from _article_slots(child, tag, in_header)
