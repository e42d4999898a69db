"""Main text extraction from web pages using site style trees (Yi, Liu and Li 2003).

The pages of a host are merged into one tree, where each node represents the containers at one path from the root. A
node is more important the more it varies across pages, measured by the entropy of its child layouts (presentation),
how rarely its text blocks repeat across pages (content), and how much such text it contributes per page (information).
Low-importance subtrees are treated as site boilerplate and pruned from each page.

The tree is a table with one row per node, built from count aggregations, so skewed hosts (even one with a third of all
pages) need no special handling.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    count_if,
    expr,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from brinelab.cluster import Workspace, get_shuffle_partitions, store
from brinelab.llm.batches import list_sizes, sliced_udf
from brinelab.llm.frames import named, unused_column_prefix, join_derived_columns
from brinelab.llm.outline import Outline
from brinelab.llm.pruning import ScoredPage
from brinelab.llm.urls import url_host

NODES_SCHEMA = """array<struct<path: bigint, parent: int, kind: string, aside: boolean, no_story: boolean, titled: boolean,
    style: bigint, is_list: boolean, blocks: array<struct<block: bigint, chars: int>>>>"""
BLOCKS_SCHEMA = "array<struct<place: int, text: string>>"
NODE_BYTES = 64


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _outline_to_node_rows(outline: Outline) -> list[tuple]:
    paths, blocks = [], [{} for _ in outline.nodes]
    for index, text in outline.blocks:
        blocks[index][_hash(text)] = len(text)
    list_indices = {node.parent for node in outline.nodes if node.number > 1}
    rows = []
    for index, (node, node_blocks) in enumerate(zip(outline.nodes, blocks)):
        paths.append(
            _hash(f"{node.kind}[{node.number}]", paths[node.parent] if paths else 0)
        )
        layout = (
            _hash(" ".join(node.style)),
            index in list_indices or "li" in node.style,
        )
        flags = node.aside, node.no_story, node.titled
        rows.append(
            (
                paths[-1],
                node.parent,
                node.kind,
                *flags,
                *layout,
                list(node_blocks.items()),
            )
        )
    return rows


def _extract_from_outline(
    extractor: Callable[[Outline], list], return_type: str
) -> Column:
    """Parse each row's ``html`` into an outline and apply ``extractor`` to it."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extractor(Outline(html or "")) for html in pages.to_pylist()], arrow_type
        )

    return sliced_udf(extract_batch, return_type)("html")


def _page_key() -> dict[str, Column]:
    return {"site": xxhash64(url_host()), "page": xxhash64("html")}


def extract_page_nodes(pages: DataFrame) -> DataFrame:
    """Return one row per container of each host's distinct pages, with its index (``place``) and tree ``node``."""
    outlines = pages.select(
        *named(_page_key()),
        _extract_from_outline(_outline_to_node_rows, NODES_SCHEMA).alias("nodes"),
    )
    deduplicated = outlines.dropDuplicates(["site", "page"])
    nodes = deduplicated.select(
        "site", "page", posexplode("nodes").alias("place", "own")
    )
    return (
        nodes.select("*", "own.*")
        .withColumn("node", xxhash64("site", "path"))
        .drop("own", "path")
    )


def build_site_style_tree(nodes: DataFrame) -> DataFrame:
    """Aggregate ``extract_page_nodes`` rows into ``n_pages``, ``n_styles`` and importance scores per ``node``.

    ``presentation`` and ``content`` range from 0 to 1, using entropies in base ``n_pages``; a node found on only one
    page scores 1. ``information`` is the node's mean character count per page, weighted by ``content``.
    ``repetition`` is the fraction of its pages on which it is a list, either of items or of containers of one kind.
    """
    style_counts = nodes.groupBy("node", "style").agg(
        count("*").alias("count"), count_if("is_list").alias("n_lists")
    )
    style_stats = style_counts.groupBy("node").agg(
        F.sum("count").alias("n_pages"),
        count("*").alias("n_styles"),
        expr("sum(count * ln(count)) / sum(count) AS style_spread"),
        expr("sum(n_lists) / sum(count) AS repetition"),
    )
    block_counts = (
        nodes.select("node", inline("blocks")).groupBy("node", "block", "chars").count()
    )
    # A block that appears on c pages has entropy ln c. Blocks are weighted by length.
    text_stats = block_counts.groupBy("node").agg(
        expr("sum(count * chars) AS all_chars"),
        expr("sum(count * chars * ln(count)) / sum(count * chars) AS text_spread"),
    )
    content_expr = "round(1 - nvl(try_divide(text_spread, ln(n_pages)), 0), 9)"
    return style_stats.join(text_stats, "node", "left").selectExpr(
        "node",
        "n_pages",
        "n_styles",
        "repetition",
        "round(1 - nvl(try_divide(style_spread, ln(n_pages)), 0), 9) AS presentation",
        f"{content_expr} AS content",
        f"{content_expr} * nvl(all_chars, 0) / n_pages AS information",
    )


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    slot_share: float = 0.25,
    trust_markup: bool = True,
) -> DataFrame:
    """Extract the main text of ``html`` into a ``text`` column. The input also needs a ``url`` column.

    A page's main node is the one with the highest information score in the site tree, with ties going to the first.
    The main content is the article enclosing that node, or else the smallest enclosing subtree with a headline. The
    following are then pruned:

    - boilerplate: a subtree or a node's own text with under ``threshold`` times the main node's importance. Headings
      and tables within the main content are evaluated with the subtree that contains them;
    - template slots that vary per page, such as adverts: subtrees beside the main content with under ``threshold``
      times its presentation score and under ``slot_share`` of its information score;
    - threads, such as reader comments: lists that follow the main content, and anything that follows an article.

    With ``trust_markup``, elements marked up as menus, adverts and the like are then removed too, unless the tree
    shows that they contain the main content or are a significant part of it. For hosts with few pages, markup is
    nearly the only signal.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    Pages are never truncated. Null html, or a page without text, yields an empty string. URLs without a host share
    one tree. Pages with the same host and html count once and get the same text; no id is required.
    """

    def compute_keep_masks(batch: pa.Array) -> pa.Array:
        masks = [
            ScoredPage(nodes, threshold, slot_share, trust_markup).kept()
            for nodes in batch.to_pylist()
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    with Workspace(pages.sparkSession) as workspace:
        nodes = workspace.store(extract_page_nodes(pages))
        tree = workspace.store(build_site_style_tree(nodes))
        size_exprs = (
            "aggregate(blocks.chars, 0, (total, chars) -> total + chars) AS chars",
            "size(blocks) AS n_blocks",
        )
        scored = nodes.selectExpr("*", *size_exprs).join(tree, "node")
        node_columns = (
            "parent",
            "kind",
            "aside",
            "no_story",
            "titled",
            "chars",
            "n_blocks",
        )
        node = struct("place", *node_columns, *tree.drop("node").columns)
        # Repartition explicitly: these rows are small but expensive, and AQE would coalesce them into too few tasks.
        by_page = scored.repartition(
            get_shuffle_partitions(pages.sparkSession), "site", "page"
        ).groupBy("site", "page")
        outlines = by_page.agg(sort_array(collect_list(node)).alias("nodes"))
        keep_mask_udf = sliced_udf(
            compute_keep_masks,
            "array<boolean>",
            lambda batch: NODE_BYTES * list_sizes(batch),
        )
        keep_masks = store(
            outlines.select("site", "page", keep_mask_udf("nodes").alias("kept"))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        content_blocks = F.filter(
            blocks_col, lambda block: get(result["kept"], block["place"])
        )
        return {"text": array_join(content_blocks["text"], "\n\n")}

    # Parsing each page twice is cheaper than materializing all its text between passes.
    blocks_col = unused_column_prefix(pages, "_blocks")
    parsed = pages.withColumn(
        blocks_col, _extract_from_outline(lambda outline: outline.blocks, BLOCKS_SCHEMA)
    )
    return join_derived_columns(
        parsed, keep_masks, _page_key(), build_output_columns
    ).drop(blocks_col)
