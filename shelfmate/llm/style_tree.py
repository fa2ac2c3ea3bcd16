"""Main-text extraction using site style trees (Yi, Liu and Li, 2003).

The outlines of a host's pages are merged with per-node aggregations, so no task has to hold an
entire host. Templates repeat their presentation and their content, while articles vary in both:

- Presentation importance is the entropy of a node's styles over the m pages that contain it.
- Content importance is one minus the entropy of a text block's distribution over those pages,
  averaged by length. Link text does not count as content.
- A branch's composite importance combines the two, giving presentation more weight the more styles
  its node has.

Entropies use base m + 1, so that a few pages are weaker evidence than many.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.columns import evaluate_once
from shelfmate.llm.html_outline import HINTED, Outline, fingerprint
from shelfmate.llm.tasks import sanitize_text, with_arrow_columns
from shelfmate.operators.joins import lookup_join
from shelfmate.sources import scratch

THRESHOLD = 0.35
ATTENUATION = 0.9
DIGITS_PATTERN = re.compile("[0-9]+")

# Flags indicating that a node contains the article, most reliable first.
ARTICLE_SIGNALS = ("is_article", "has_title")

# Size bonus, in characters, for paragraphs under a title, since a few sentences are weak evidence.
TITLE_BONUS = 200

# Captures the host of a URL, with or without a scheme, user and port.
HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"

OUTLINE_SCHEMA = """
    tree array<struct<
        node long, parent int, is_article boolean, mark tinyint, has_title boolean,
        has_titled_prose boolean, has_text boolean
    >>,
    features array<struct<node long, is_style boolean, feature long, chars long, link_chars long>>,
    blocks array<struct<place int, text string>>
"""


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace `html` with `text`, the article's blocks joined by blank lines, and add `n_chars`.

    Every visible branch is scored against its host's style tree. A branch is removed if its
    importance is at most `threshold` times that of the page's main content node (its
    highest-weighted text), or if it lies outside the article containing that node. Ads and comments
    can vary as much as articles, so a branch marked up as boilerplate has zero importance unless
    the tree shows that it only wraps the article.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis.
    Pages without a URL are treated as one host. A host's only page is scored on its markup and
    links alone. The main content node is kept however often its text repeats, with ties going to
    the first node. All rows and other columns are preserved, except that existing `text` and
    `n_chars` columns are replaced.
    """
    outlines = scratch.save(_parse_outlines(pages))
    removals = scratch.save(
        _removals_by_layout(outlines, compute_node_importance(outlines), threshold)
    )
    removed = F.coalesce("removed", F.array())
    content_blocks = F.filter(
        "blocks", lambda block: ~F.array_contains(removed, block["place"])
    )
    page = F.col("page").withField("text", F.array_join(content_blocks["text"], "\n\n"))
    joined_df = lookup_join(
        outlines.select("page", "layout", "blocks"), removals, ["layout"], "left"
    )
    extracted_df = joined_df.select(page.alias("page")).select("page.*")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def compute_node_importance(outlines: DataFrame) -> DataFrame:
    """Aggregate outlines to (node, styles, presentation, content, chars), with `chars` per page."""
    feature_stats = (
        outlines.select(F.inline("features"))
        .groupBy("node", "is_style", "feature")
        .agg(
            *map(
                F.expr,
                ["count(*) n", "sum(chars) chars", "sum(chars - link_chars) prose"],
            )
        )
    )
    node_stats = feature_stats.groupBy("node").agg(
        F.expr("count_if(is_style) AS styles"),
        F.expr("sum(n) FILTER (WHERE is_style) AS pages"),
        F.expr("sum(n * ln(n)) FILTER (WHERE is_style) AS style_repetition"),
        F.expr("sum(prose * ln(n)) AS prose_repetition"),
        F.expr("sum(prose) AS prose"),
        F.expr("sum(chars) AS chars"),
    )
    return node_stats.selectExpr(
        "node",
        "styles",
        "(ln(pages) - style_repetition / pages) / ln(pages + 1) AS presentation",
        "(prose - prose_repetition / ln(pages + 1)) / greatest(chars, 1) AS content",
        "chars / pages AS chars",
    )


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Return `page` without its HTML, the `OUTLINE_SCHEMA` columns and a `layout` tree hash."""

    def parse_batch(htmls: pa.Array, hosts: pa.Array) -> list[tuple]:
        return list(
            zip(
                *map(
                    _outline_to_row, map(Outline, htmls.to_pylist(), hosts.to_pylist())
                )
            )
        )

    host = F.lower(F.regexp_extract(sanitize_text("url"), HOST_PATTERN, 1))
    df = pages.select(F.struct("*").dropFields("html").alias("page"), "html", "url")
    outlines = with_arrow_columns(
        df, [sanitize_text("html"), host], parse_batch, OUTLINE_SCHEMA
    )
    return outlines.drop("html", "url").withColumn("layout", F.xxhash64("tree"))


def _outline_to_row(outline: Outline) -> tuple[list, list, list]:
    """Build an `OUTLINE_SCHEMA` row. Blocks that differ only in their digits share a feature."""
    text_nodes = {block.node for block in outline.blocks}
    tree = [
        (
            n.key,
            n.parent,
            n.is_article,
            n.mark,
            n.has_title,
            n.has_titled_prose,
            idx in text_nodes,
        )
        for idx, n in enumerate(outline.nodes)
    ]
    styles = [
        (node.key, True, fingerprint(",".join(node.style)), 0, 0)
        for node in outline.nodes
    ]
    text_sizes = {
        (outline.nodes[idx].key, False, fingerprint(DIGITS_PATTERN.sub("", text))): (
            len(text),
            link_chars,
        )
        for idx, text, link_chars in outline.blocks
    }
    features = styles + [feature + sizes for feature, sizes in text_sizes.items()]
    return tree, features, [block[:2] for block in outline.blocks]


def _removals_by_layout(
    outlines: DataFrame, importance: DataFrame, threshold: float
) -> DataFrame:
    """Return (layout, removed): the indices of text nodes to drop, for layouts that have any."""

    def find_removals(trees: pa.Array) -> list[list]:
        return [[_removed_node_indices(tree, threshold) for tree in trees.to_pylist()]]

    layouts = outlines.select("layout", "tree").distinct()
    nodes = layouts.select("layout", F.posexplode("tree").alias("place", "entry"))
    scored_nodes = lookup_join(
        nodes.select("layout", "place", "entry.*"), importance, ["node"]
    )
    fields = [
        name for name in scored_nodes.columns if name not in ("node", "layout", "place")
    ]
    trees = scored_nodes.groupBy("layout").agg(
        F.sort_array(F.collect_list(F.struct("place", *fields))).alias("tree")
    )
    removals = with_arrow_columns(
        trees, [F.col("tree")], find_removals, "removed array<int>"
    )
    removed = evaluate_once(F.col("removed")).alias("removed")
    return removals.select("layout", removed).filter(F.size("removed") > 0)


def _removed_node_indices(tree: list[dict], threshold: float) -> list[int]:
    """Return the indices of nodes whose own text is not in the article. Parents must come first."""

    def composite_score(node: dict, content_score: float) -> float:
        content_weight = ATTENUATION ** node["styles"]
        return (1 - content_weight) * node[
            "presentation"
        ] + content_weight * content_score

    boilerplate = _find_boilerplate_nodes(tree, threshold)
    sizes = [0 if idx in boilerplate else _size(node) for idx, node in enumerate(tree)]
    weights = [size * node["content"] for size, node in zip(sizes, tree)]
    main_idx = _find_main_content_node(tree, sizes, boilerplate)
    branch_scores = [0.0] * len(tree)
    for idx, node in reversed(list(enumerate(tree))):
        if idx in boilerplate:
            continue
        branch_scores[idx] = composite_score(node, weights[idx] / (sizes[idx] or 1))
        if idx:
            sizes[node["parent"]] += sizes[idx]
            weights[node["parent"]] += sizes[idx] * branch_scores[idx]
            tree[node["parent"]]["has_title"] |= node["has_title"]

    main_path = _path_to_root(tree, main_idx)
    article_roots = [
        idx for signal in ARTICLE_SIGNALS for idx in main_path if tree[idx][signal]
    ]
    retained = set(
        main_path[: main_path.index(article_roots[0]) + 1]
        if article_roots
        else main_path
    )
    cutoff = threshold * composite_score(tree[main_idx], tree[main_idx]["content"])
    for idx, node in enumerate(tree):
        if (
            node["parent"] in retained
            and idx not in boilerplate
            and branch_scores[idx] > cutoff
        ):
            retained.add(idx)

    def is_content(idx: int, node: dict) -> bool:
        return idx in retained and composite_score(node, node["content"]) > cutoff

    return [
        idx
        for idx, node in enumerate(tree)
        if node["has_text"] and not is_content(idx, node)
    ]


def _find_main_content_node(
    tree: list[dict], sizes: list[float], boilerplate: set[int]
) -> int:
    """Return the highest-weighted node's index. Titles add weight only if no article is marked."""
    has_article = any(
        node["is_article"] for idx, node in enumerate(tree) if idx not in boilerplate
    )

    def node_weight(idx: int) -> float:
        has_bonus = tree[idx]["has_titled_prose"] and sizes[idx] > 0 and not has_article
        return (sizes[idx] + TITLE_BONUS * has_bonus) * tree[idx]["content"]

    return max(range(len(tree)), key=node_weight)


def _find_boilerplate_nodes(tree: list[dict], threshold: float) -> set[int]:
    """Return the indices of all nodes in branches marked as boilerplate.

    Hints on the path to the page's highest-weighted text are ignored if that text's importance
    exceeds `threshold`, the hinted branches contain a title, and no article is found outside them.
    """

    def collect_marked(ignored: Collection[int]) -> set[int]:
        indices = set()
        for idx, node in enumerate(tree):
            if node["parent"] in indices or node["mark"] and idx not in ignored:
                indices.add(idx)
        return indices

    boilerplate = collect_marked(())
    unmarked_nodes = (node for idx, node in enumerate(tree) if idx not in boilerplate)
    if any(node[signal] for node in unmarked_nodes for signal in ARTICLE_SIGNALS):
        return boilerplate
    main_idx = max(
        range(len(tree)), key=lambda idx: _size(tree[idx]) * tree[idx]["content"]
    )
    remaining = collect_marked(
        {idx for idx in _path_to_root(tree, main_idx) if tree[idx]["mark"] == HINTED}
    )
    has_title = any(tree[idx]["has_title"] for idx in boilerplate - remaining)
    return (
        remaining
        if has_title and tree[main_idx]["content"] > threshold
        else boilerplate
    )


def _size(node: dict) -> float:
    return node["chars"] * node["has_text"]


def _path_to_root(tree: list[dict], idx: int) -> list[int]:
    path = [idx]
    while path[-1]:
        path.append(tree[path[-1]]["parent"])
    return path
