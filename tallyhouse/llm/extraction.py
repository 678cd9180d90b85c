"""Extract the main text of web pages using a wrapper induced from all pages of each host.

Pages are parsed once, without a shuffle. A *layout* is a (host, tree) pair. Only distinct layouts
are aligned, and only text hashes and counts are aggregated by slot.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    unhex,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Columns,
    map_batches_to_column,
    fold_groups,
    map_batches,
)
from tallyhouse.llm.html_tree import parse_page
from tallyhouse.llm.wrappers import (
    SHARE_OF_SLOT,
    Slot,
    align,
    find_content_nodes,
    induce_wrapper,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import stage, stage_and_release

# Text counts as template if it appears in its slot on at least this many distinct pages, and on at
# least SHARE_OF_SLOT of the pages that use the slot. The host's other pages are ignored, so a small
# site section can have its own template.
MIN_PAGES = 3
# A slot is rare if its page count is below this fraction of that of the host's most common slot.
RARE_SHARE = 0.1

# A host's layouts are merged and aligned in parallel, in partitions of roughly this size.
LAYOUTS_PER_PART = 256

_PART_KEY = ["host", "parts", "part"]
_SLOT_KEY = ["host", "slot"]
_HOST_PATTERN = r"^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"
_PARSED_PAGE_DDL = (
    "page_id bigint, url string, tree string, "
    "blocks array<struct<node: int, text: string, linked: int>>"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each row's article from ``html`` as ``page_id``, ``url``, ``text`` and ``n_chars``.

    Text that is constant in a slot across a host's pages is template. Text that varies is content,
    except for menus, boilerplate identified by the markup, and slots outside the main section.
    Duplicate pages count once, and hosts with fewer than :data:`MIN_PAGES` pages are classified by
    structure alone. Null HTML yields empty text, pages without a host share one wrapper, and
    duplicate rows are preserved.
    """
    typed_df = pages.selectExpr(
        "bigint(page_id)", "string(url)", "make_valid_utf8(html) AS html"
    )
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    layout_key = unhex(md5(concat_ws("/", "host", "tree")))
    trees_df = map_batches(typed_df, _parse_pages, _PARSED_PAGE_DDL).withColumn(
        "host", host
    )
    parsed_df = stage(trees_df.withColumn("layout", layout_key), compression="zstd")

    aligned_df = _align_layouts(parsed_df)
    stats_df = (
        _compute_slot_statistics(parsed_df, aligned_df)
        .groupBy("layout")
        .agg(collect_list(struct("slot", *Slot._fields)).alias("statistics"))
    )
    layout_stats_df = aligned_df.join(stats_df, "layout", "left")
    input_cols = (col(name) for name in ("tree", "slots", "statistics"))
    content = map_batches_to_column(
        _build_content_rules, "map<int, array<bigint>>", *input_cols
    )
    rules_df = stage(layout_stats_df.select("layout", content.alias("content")))

    def is_content(block: Column) -> Column:
        template_hashes = try_element_at("content", block["node"])
        return ~array_contains(template_hashes, xxhash64(block["text"]))

    text = array_join(F.filter("blocks", is_content)["text"], " ")
    texts_df = parsed_df.join(rules_df, "layout").select(
        "page_id", "url", text.alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def induce_wrappers(
    layouts: DataFrame, layouts_per_part: int = LAYOUTS_PER_PART
) -> DataFrame:
    """Merge (``host``, ``tree``, ``pages``) rows into one wrapper per host, most common first.

    Large hosts are merged per partition, and the partial wrappers are merged recursively until one
    remains, so group size does not grow with the size of the host.
    """
    if layouts_per_part < 2:
        raise ValueError("a part must hold at least two layouts")
    sort_keys = [desc("pages"), "tree"]
    schema = "host string, parts bigint, tree string, pages bigint"
    merged_df = stage(
        fold_groups(
            _partition_layouts(layouts, layouts_per_part),
            _PART_KEY,
            sort_keys,
            _merge,
            schema,
        )
    )
    complete_df, partial_df = (
        merged_df.filter(condition).drop("parts")
        for condition in ("parts = 1", "parts > 1")
    )
    if partial_df.isEmpty():
        return complete_df
    deduplicated_df = partial_df.groupBy("host", "tree").agg(
        F.max("pages").alias("pages")
    )
    return complete_df.unionByName(induce_wrappers(deduplicated_df, layouts_per_part))


def _partition_layouts(layouts: DataFrame, layouts_per_part: int) -> DataFrame:
    """Add the host's partition count (``parts``) and each layout's partition index (``part``)."""
    part_counts_df = layouts.groupBy("host").agg(
        ceil(count("*") / layouts_per_part).alias("parts")
    )
    return join_lookup(layouts, part_counts_df, "host").withColumn(
        "part", pmod(xxhash64("tree"), "parts")
    )


def _align_layouts(parsed_df: DataFrame) -> DataFrame:
    """Return each layout with ``slots``, the positions of its nodes in the host's wrapper."""
    layouts_df = stage(
        parsed_df.groupBy("layout", "host", "tree").agg(count("*").alias("pages"))
    )
    wrappers_df = induce_wrappers(layouts_df).select(
        "host", col("tree").alias("wrapper")
    )
    salted_df = _partition_layouts(layouts_df, LAYOUTS_PER_PART)
    replicated_df = stage(
        salted_df.select(*_PART_KEY).distinct().join(wrappers_df, "host")
    )
    slots = map_batches_to_column(
        _align_to_slots, "array<bigint>", col("tree"), col("wrapper")
    )
    return stage(
        salted_df.join(replicated_df, _PART_KEY).select(
            *layouts_df.columns, slots.alias("slots")
        )
    )


def _compute_slot_statistics(parsed_df: DataFrame, aligned_df: DataFrame) -> DataFrame:
    """Compute the :class:`Slot` fields per ``layout`` and ``slot``, skipping slots without text."""
    outline = transform(
        "blocks",
        lambda block: struct(
            block["node"].alias("node"),
            xxhash64(block["text"]).alias("hash"),
            length(block["text"]).alias("chars"),
            block["linked"].alias("linked"),
        ),
    )
    outlines_df = parsed_df.select(
        "layout", array_distinct(outline).alias("outline")
    ).distinct()
    pages_df = stage_and_release(outlines_df).join(
        aligned_df.select("layout", "host", "slots"), "layout"
    )
    blocks_df = pages_df.select("layout", "host", "slots", inline("outline"))
    slot_blocks_df = blocks_df.withColumn("slot", get("slots", col("node")))
    used_slots = transform(
        array_distinct("outline.node"), lambda node: get("slots", node)
    )
    slot_usage_df = pages_df.select(
        "host", explode(used_slots).alias("slot"), lit(1).alias("pages")
    )
    totals_df = stage(
        slot_blocks_df.unionByName(slot_usage_df, allowMissingColumns=True)
        .groupBy(*_SLOT_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("pages", "chars", "linked")))
    )
    repeated_df = stage_and_release(
        slot_blocks_df.groupBy(*_SLOT_KEY, "hash")
        .agg(count("*").alias("repeats"), F.sum("chars").alias("repeated_chars"))
        .filter(col("repeats") >= MIN_PAGES)
        .join(totals_df.select(*_SLOT_KEY, "pages"), _SLOT_KEY)
        .withColumn("is_constant", col("repeats") >= SHARE_OF_SLOT * col("pages"))
    )
    constants_df = (
        repeated_df.filter("is_constant")
        .groupBy(*_SLOT_KEY)
        .agg(
            F.sum("repeated_chars").alias("constant"),
            collect_list("hash").alias("constants"),
        )
    )
    host_pages_df = totals_df.groupBy("host").agg(F.max("pages").alias("host_pages"))
    slot_stats_df = join_lookup(totals_df, host_pages_df, "host").join(
        constants_df, _SLOT_KEY, "left"
    )
    slot_stats_df = slot_stats_df.select(
        *_SLOT_KEY,
        (col("chars") / col("pages")).alias("chars"),
        (col("linked") / col("pages")).alias("linked_chars"),
        (coalesce("constant", lit(0)) / col("pages")).alias("constant_chars"),
        coalesce("constants", array()).alias("constants"),
        "pages",
        (col("pages") < RARE_SHARE * col("host_pages")).alias("is_rare"),
    )
    return (
        aligned_df.select("layout", "host", explode("slots").alias("slot"))
        .join(stage_and_release(slot_stats_df), _SLOT_KEY)
        .join(
            stage_and_release(_compute_slot_copies(slot_blocks_df, repeated_df)),
            ["layout", "slot"],
            "left",
        )
        .withColumn("copies", coalesce("copies", array()))
    )


def _compute_slot_copies(
    slot_blocks_df: DataFrame, repeated_df: DataFrame
) -> DataFrame:
    """Compute :attr:`Slot.copies` per ``layout`` and ``slot``.

    Text missing from ``repeated_df`` is treated as appearing on a single page.
    """
    return (
        slot_blocks_df.join(repeated_df, [*_SLOT_KEY, "hash"], "left")
        .filter("is_constant IS NOT TRUE")
        .groupBy("layout", "slot", coalesce("repeats", lit(1)).alias("repeats"))
        .agg(F.sum("chars").alias("chars"))
        .groupBy("layout", "slot")
        .agg(collect_list(array("repeats", "chars")).alias("copies"))
    )


def _parse_pages(page_ids: pa.Array, urls: pa.Array, pages: pa.Array) -> Columns:
    trees, blocks = zip(*(parse_page(page or "") for page in pages.to_pylist()))
    serialized_trees = [json.dumps(tree) for tree in trees]
    return {
        "page_id": page_ids,
        "url": urls,
        "tree": serialized_trees,
        "blocks": blocks,
    }


def _merge(layouts: Iterator[dict]) -> dict:
    """Merge layouts into one wrapper, ranked by the page count of its most common layout."""
    first = next(layouts)
    trees = (
        json.loads(layout["tree"]) for group in ([first], layouts) for layout in group
    )
    return {"tree": json.dumps(induce_wrapper(trees)), "pages": first["pages"]}


def _align_to_slots(trees: pa.Array, wrappers: pa.Array) -> list[list[int]]:
    pairs = zip(trees.to_pylist(), wrappers.to_pylist())
    return [align(json.loads(tree), json.loads(wrapper)) for tree, wrapper in pairs]


def _build_content_rules(
    trees: pa.Array, slots: pa.Array, statistics: pa.Array
) -> list[list[tuple]]:
    rules = []
    for tree, slot_ids, rows in zip(
        trees.to_pylist(), slots.to_pylist(), statistics.to_pylist()
    ):
        stats_by_slot = {row.pop("slot"): Slot(**row) for row in rows or ()}
        nodes = find_content_nodes(
            json.loads(tree),
            [stats_by_slot.get(slot_id, Slot()) for slot_id in slot_ids],
        )
        rules.append(list(nodes.items()))
    return rules
