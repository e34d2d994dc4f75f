"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

Containers at the same DOM path across a host's pages map to one node of its tree. Anything a site repeats is treated
as template, so a node's importance reflects how much its presentation (the layout styles of its children) and its
content (its text blocks) vary between pages. The tree is a DataFrame built by aggregation and is never materialized
in a single task, so a host may have any number of pages.

Entropy gives no signal for single-page hosts, or for ads and comments that differ on every page. A container's
importance is therefore also discounted by its link density, and when its markup identifies it as boilerplate.
"""

from collections.abc import Sequence
from itertools import compress

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.corpus import with_arrow_columns
from flowsieve.llm.page_outline import Outline
from flowsieve.operators.skew import lookup_join, salted_join
from flowsieve.operators.tasks import register_pickle_by_value
from flowsieve.sources.scratch import Workspace, new_folder

register_pickle_by_value(__name__)

# A node's content weight decays by this factor per distinct style; the remaining weight goes to presentation.
_ATTENUATION = 0.9
# Cap on the page count used to normalize entropy: text repeated on this many pages is template on any host.
_TEMPLATE_PAGES = 6
_BOILERPLATE_DISCOUNT = 0.1
_TEMPLATE_DISCOUNT = 0.05
_CONTAINERS_PER_BATCH = 50_000

_CONTAINER_TYPE = pa.struct(
    [
        ("node", pa.int64()),
        ("style", pa.int64()),
        ("parent", pa.int32()),
        ("chars", pa.int64()),
    ]
    + [
        ("link_chars", pa.int64()),
        ("headline", pa.int64()),
        ("furniture", pa.bool_()),
        ("article", pa.bool_()),
    ]
)
_BLOCK_TYPE = pa.struct(
    [
        ("branch", pa.int32()),
        ("node", pa.int64()),
        ("feature", pa.int64()),
        ("text", pa.string()),
    ]
)
_OUTLINE_SCHEMA = """branches ARRAY<STRUCT<node: BIGINT, style: BIGINT, parent: INT, chars: BIGINT, link_chars: BIGINT,
    headline: BIGINT, furniture: BOOLEAN, article: BOOLEAN>>,
    blocks ARRAY<STRUCT<branch: INT, node: BIGINT, feature: BIGINT, text: STRING>>"""


def extract_main_text(pages: DataFrame, min_importance: float = 0.45) -> DataFrame:
    """Replace ``html`` with the extracted ``text`` and its ``n_chars``. Requires ``url`` and ``html`` columns.

    The text is the selected blocks joined by a space in page order. It is empty if the HTML is null or no block is
    selected. A page without a parseable host is treated as its own site. Duplicate pages count once in the tree, but
    every row is returned. Pages are parsed in full regardless of length or depth, and existing ``text`` and
    ``n_chars`` columns are overwritten.
    """
    workspace = Workspace(new_folder(pages.sparkSession, "style-tree"))
    html = F.coalesce("html", F.lit(""))
    host = F.nullif(
        F.lower(F.regexp_extract("url", r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1)),
        F.lit(""),
    )
    input_df = pages.select(
        F.struct("*").alias("row"),
        html.alias("html"),
        F.coalesce(host, F.md5(html)).alias("host"),
    )
    outlines = with_arrow_columns(
        input_df, _parse_outlines, _OUTLINE_SCHEMA, F.col("html"), F.col("host")
    )
    passthrough = F.col("row").dropFields("html", "text", "n_chars").alias("row")
    hash_cols = F.xxhash64("branches.node").alias("layout"), F.xxhash64(
        "branches.node", "blocks.feature"
    ).alias("page")
    outlines = workspace.store(
        outlines.select(passthrough, *hash_cols, "branches", "blocks"),
        "outlines",
        compression="zstd",
    )

    # Pages with the same layout share one row of importance scores, which is no larger than one of those pages.
    layout_nodes = outlines.select(
        "layout", F.posexplode("branches.node").alias("place", "node")
    ).distinct()
    layout_nodes = workspace.store(layout_nodes, "places")
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("place", "importance", "usual_chars"))
    )
    layouts = (
        salted_join(layout_nodes, build_site_style_tree(outlines), ["node"])
        .groupBy("layout")
        .agg(sorted_nodes.alias("nodes"))
    )
    scored_df = lookup_join(outlines, layouts, ["layout"], 64 * layout_nodes.count())

    def compute_keep_masks(containers: pa.Array, nodes: pa.Array) -> Sequence:
        pairs = zip(containers.to_pylist(), nodes.to_pylist(), strict=True)
        return [
            pa.array(
                [_select_content_containers(*page, min_importance) for page in pairs]
            )
        ]

    input_cols = F.col("branches"), F.col("nodes")
    flagged_df = with_arrow_columns(
        scored_df,
        compute_keep_masks,
        "kept ARRAY<BOOLEAN>",
        *input_cols,
        batch_size=_CONTAINERS_PER_BATCH,
    )
    text = F.concat_ws(
        " ", F.filter("blocks", lambda block: F.col("kept")[block["branch"]])["text"]
    )
    return flagged_df.select("row.*", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def build_site_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute ``presentation``, ``content`` and composite ``importance`` in [0, 1] for each ``node`` of every host.

    ``usual_chars`` is the node's mean text length, excluding headlines and links. Pages are deduplicated by ``page``.
    """
    body_chars = F.greatest(
        F.col("chars") - F.col("headline") - F.col("link_chars"), F.lit(0)
    )
    styles = outlines.select("page", F.inline("branches")).select(
        "node", "style", "page", body_chars.alias("chars")
    )
    features = outlines.select(
        "page", F.inline(F.arrays_zip("blocks.node", "blocks.feature"))
    )

    frequency = F.col("count")
    agg_exprs = F.count("*").alias("count"), F.sum("chars").alias("chars")
    by_style = styles.distinct().groupBy("node", "style").agg(*agg_exprs)
    presentation_stats = by_style.groupBy("node").agg(
        (F.sum("chars") / F.sum(frequency)).alias("usual_chars"),
        F.sum(frequency).alias("pages"),
        F.count("*").alias("styles"),
        (
            F.log(F.sum(frequency))
            - F.sum(frequency * F.log(frequency)) / F.sum(frequency)
        ).alias("style_entropy"),
    )
    feature_counts = (
        features.distinct().groupBy("node", "feature").count().groupBy("node")
    )
    content_stats = feature_counts.agg(
        F.avg(F.log(F.least(frequency, F.lit(_TEMPLATE_PAGES)))).alias("spread")
    )

    def normalize_entropy(col_name: str) -> Column:
        max_entropy = F.log(F.least("pages", F.lit(_TEMPLATE_PAGES)))
        return F.least(F.zeroifnull(F.try_divide(col_name, max_entropy)), F.lit(1.0))

    presentation = normalize_entropy("style_entropy")
    content = 1 - normalize_entropy("spread")
    content_weight = F.pow(_ATTENUATION, "styles")
    return presentation_stats.join(content_stats, "node", "left").select(
        "node",
        "usual_chars",
        presentation.alias("presentation"),
        content.alias("content"),
        F.round(
            (1 - content_weight) * presentation + content_weight * content, 9
        ).alias("importance"),
    )


def _parse_outlines(pages: pa.Array, hosts: pa.Array) -> Sequence:
    containers, blocks = zip(
        *map(_parse_outline, pages.to_pylist(), hosts.to_pylist()), strict=True
    )
    return pa.array(containers, pa.list_(_CONTAINER_TYPE)), pa.array(
        blocks, pa.list_(_BLOCK_TYPE)
    )


def _parse_outline(html: str, host: str) -> tuple[list[dict], list[tuple]]:
    outline = Outline(html)
    containers = []
    blocks = []
    for container in outline.branches:
        parent_key = containers[container.parent]["node"] if containers else host
        hashes = {
            "node": _hash(f"{parent_key}/{container.step}".encode()),
            "style": _hash(" ".join(container.style).encode()),
        }
        containers.append(
            vars(container) | hashes | {"chars": 0, "link_chars": 0, "headline": 0}
        )
    for block in outline.blocks:
        container = containers[block.branch]
        container["chars"] += len(block.text)
        container["link_chars"] += block.link_chars
        container["headline"] += len(block.text) * block.headline
        blocks.append(
            (
                block.branch,
                container["node"],
                _hash_block_text(block.text.encode()),
                block.text,
            )
        )
    return containers, blocks


def _hash_block_text(text: bytes) -> int:
    """Hash a block, ignoring digits unless they are at least half of it, so dates and counters don't hide templates."""
    without_digits = text.translate(None, b"0123456789")
    return _hash(without_digits if 2 * len(without_digits) > len(text) else text)


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def _select_content_containers(
    containers: list[dict], nodes: list[dict], threshold: float
) -> list[bool]:
    """Return a mask over one page's containers that is true where the container's own blocks are main text."""
    parents = [container["parent"] for container in containers]
    non_link_chars = [
        container["chars"] - container["link_chars"] for container in containers
    ]
    discounts = _compute_markup_discounts(containers, parents, non_link_chars)
    weights = [
        chars * (discount >= threshold)
        for chars, discount in zip(non_link_chars, discounts, strict=True)
    ]
    important_mask = [
        node["importance"] * discount >= threshold
        for node, discount in zip(nodes, discounts, strict=True)
    ]

    main_idx = _find_main_container(containers, nodes, weights, important_mask)
    subtree_mask = _propagate_to_descendants(
        parents, [i == main_idx for i in range(len(parents))]
    )
    keep_mask = [
        in_subtree and is_important
        for in_subtree, is_important in zip(subtree_mask, important_mask, strict=True)
    ]
    if not any(compress(weights, keep_mask)) and (main_idx or not any(keep_mask[1:])):
        # No content varies, e.g. one article served at several URLs. Keep it rather than treating it as template.
        return [
            in_subtree and weight > 0
            for in_subtree, weight in zip(subtree_mask, weights, strict=True)
        ]
    keep_mask[main_idx] |= main_idx > 0 and 2 * weights[main_idx] > sum(
        compress(weights, subtree_mask)
    )
    return keep_mask


def _compute_markup_discounts(
    containers: list[dict], parents: list[int], non_link_chars: list[int]
) -> list[float]:
    """Compute each container's discount factor from markup alone. Regardless of its name, a container with a headline
    is not flagged as boilerplate if it holds most of the non-link text or is part of an article.
    """
    totals = _sum_subtrees(parents, non_link_chars)
    headlines = _sum_subtrees(
        parents, [container["headline"] for container in containers]
    )
    in_article = _propagate_to_descendants(
        parents, [container["article"] for container in containers]
    )
    boilerplate_mask = [
        container["furniture"]
        and not (headlines[i] and (2 * totals[i] > totals[0] or in_article[i]))
        for i, container in enumerate(containers)
    ]
    return [
        (_BOILERPLATE_DISCOUNT if is_boilerplate else 1)
        * (1 - (container["link_chars"] / max(container["chars"], 1)) ** 2)
        for container, is_boilerplate in zip(
            containers,
            _propagate_to_descendants(parents, boilerplate_mask),
            strict=True,
        )
    ]


def _find_main_container(
    containers: list[dict],
    nodes: list[dict],
    weights: list[int],
    important_mask: list[bool],
) -> int:
    """Find the innermost container with the headline, if any, and most of the page's or article's important text.

    Scores include the node's mean text length across the site, so long comments do not outweigh a short article.
    """
    parents = [container["parent"] for container in containers]
    body_scores = []
    important_headlines = []
    all_headlines = []
    for container, node, weight, is_important in zip(
        containers, nodes, weights, important_mask, strict=True
    ):
        body_score = (
            max(weight - container["headline"], 0) + 2 * node["usual_chars"]
            if weight
            else 0
        )
        body_scores.append(
            body_score if is_important else body_score * _TEMPLATE_DISCOUNT
        )
        all_headlines.append(bool(weight and container["headline"]))
        important_headlines.append(all_headlines[-1] and is_important)
    totals = _sum_subtrees(parents, body_scores)
    headline_counts = _sum_subtrees(
        parents, important_headlines if any(important_headlines) else all_headlines
    )
    candidates = [
        i for i, count in enumerate(headline_counts) if count == headline_counts[0]
    ]
    article_candidates = [
        i for i in candidates if containers[i]["article"] and 4 * totals[i] >= totals[0]
    ]
    if article_candidates:
        max_score = max(totals[i] for i in article_candidates)
        return max(i for i in article_candidates if 2 * totals[i] >= max_score)
    return max(
        (i for i in candidates if headline_counts[0] and 2 * totals[i] > totals[0]),
        default=0,
    )


def _sum_subtrees(parents: list[int], values: Sequence[float]) -> list[float]:
    """Return the sum of ``values`` over each container and its descendants."""
    totals = list(values)
    for i in range(len(parents) - 1, 0, -1):
        totals[parents[i]] += totals[i]
    return totals


def _propagate_to_descendants(parents: list[int], flags: list[bool]) -> list[bool]:
    """Return whether each container or any of its ancestors is flagged."""
    flags = list(flags)
    for i in range(1, len(parents)):
        flags[i] = flags[i] or flags[parents[i]]
    return flags
