"""Split a market into independent submarkets by finding the connected components of its pairs.

Proposers that share an acceptor are linked to the one with the lowest id, which keeps the graph no larger
than the market. Each randomized contraction step then merges every node into whichever of itself and its
neighbours has the lowest random priority, removing a constant fraction of the nodes regardless of the graph's
diameter (Bögeholz, Brand and Todor, *In-database Connected Component Analysis*, 2020). Once too few links
remain for any node to be a hot key, chained window functions contract them into stars in far fewer jobs
(Kiveris et al., *Connected Components in MapReduce and Beyond*, 2014).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.draws import random_long
from pairloom.functions.sql import columns
from pairloom.model import (
    ACCEPTOR,
    AGENT_KEYS,
    PROPOSER,
    is_mutual,
    market_keys,
    on_side,
)
from pairloom.plans.groups import Groups, join_groups, union_by_name
from pairloom.plans.scratch import ScratchTables, materialize
from pairloom.plans.settings import get_max_group_rows, window_chain
from pairloom.solvers.in_task import PIECE

# Number of large-star/small-star iterations per window chain.
_STAR_CONTRACTION_STEPS = 4


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected component and its size for each agent in a mutual pair.

    ``component_id`` is the component's lowest proposer id; ``proposers`` and ``acceptors`` are its agent counts.
    """
    keys = market_keys(edges)
    pairs = edges.filter(is_mutual())
    scratch = ScratchTables()
    min_proposers = scratch.write(_get_min_proposer_per_acceptor(pairs))
    roots = _compute_proposer_merges(pairs, min_proposers, scratch)
    proposers = pairs.selectExpr(
        *keys,
        f"'{PROPOSER}' AS side",
        "proposer_id AS agent_id",
        f"proposer_id AS {PIECE}",
    )
    acceptors = min_proposers.selectExpr(
        *keys,
        f"'{ACCEPTOR}' AS side",
        "acceptor_id AS agent_id",
        f"neighbour AS {PIECE}",
    )
    agents = materialize(
        _apply_merges(proposers.distinct().unionByName(acceptors), PIECE, roots)
    )
    scratch.keep_only()
    component_stats = agents.groupBy(*keys, PIECE).agg(
        F.min(F.when(on_side(PROPOSER), F.col("agent_id"))).alias("component_id"),
        F.count_if(on_side(PROPOSER)).alias("proposers"),
        F.count_if(on_side(ACCEPTOR)).alias("acceptors"),
    )
    agents_with_stats = join_groups(agents, component_stats, [*keys, PIECE])
    return agents_with_stats.select(
        *keys, *AGENT_KEYS, "component_id", "proposers", "acceptors"
    )


def with_pieces(pairs: DataFrame, output_scratch: ScratchTables) -> DataFrame:
    """Copy materialized ``pairs`` to ``output_scratch``, adding each pair's connected component as ``PIECE``."""
    scratch = ScratchTables()
    roots = _compute_proposer_merges(
        pairs, _get_min_proposer_per_acceptor(pairs), scratch
    )
    combined = union_by_name(
        pairs,
        roots.selectExpr(
            *market_keys(pairs), "node AS proposer_id", "neighbour AS _root"
        ),
    )

    def add_component(df: DataFrame, proposer_groups: Groups) -> DataFrame:
        with_root = (
            proposer_groups.attach(df, **{PIECE: F.min("_root")})
            .filter("_root IS NULL")
            .drop("_root")
        )
        return with_root.withColumn(PIECE, F.coalesce(PIECE, "proposer_id"))

    labelled = output_scratch.write(
        Groups.of(combined, market_keys(pairs, "proposer_id"))
        .bundled()
        .each(combined, add_component)
    )
    scratch.keep_only()
    return labelled


def _get_min_proposer_per_acceptor(pairs: DataFrame) -> DataFrame:
    """Return the lowest proposer id for each acceptor."""
    return pairs.groupBy(*market_keys(pairs, "acceptor_id")).agg(
        F.min("proposer_id").alias("neighbour")
    )


def _compute_proposer_merges(
    pairs: DataFrame, min_proposers: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Map each linked proposer to the root of its component. The roots themselves may be omitted."""
    joined = join_groups(pairs, min_proposers, market_keys(pairs, "acceptor_id"))
    links = scratch.write(
        _deduplicate_links(joined.withColumnRenamed("proposer_id", "node"))
    )
    merges = []
    while (link_count := links.count()) > get_max_group_rows(pairs.sparkSession):
        merges.append(scratch.write(_pick_random_representatives(links, len(merges))))
        links = scratch.write(
            _deduplicate_links(
                _apply_merges(
                    _apply_merges(links, "node", merges[-1]), "neighbour", merges[-1]
                )
            )
        )
        scratch.keep_only(min_proposers, links, *merges)
    # Compose the merges in reverse, starting from the last and smallest, so each is read only once.
    roots = _contract_to_stars(links, link_count, scratch)
    for merge in reversed(merges):
        roots = scratch.write(_apply_merges(merge, "neighbour", roots))
    return roots


def _contract_to_stars(
    links: DataFrame, link_count: int, scratch: ScratchTables
) -> DataFrame:
    """Alternate large-star and small-star steps until every link points to its component's lowest node.

    Each link is directed from a higher ``node`` to a lower ``neighbour``.
    """
    keys = market_keys(links)
    min_neighbour_expr = (
        f"min(neighbour) OVER (PARTITION BY {', '.join(['node', *keys])}) AS lowest"
    )
    small_star_cols = columns(
        node="IF(neighbour = lowest, node, neighbour)",
        moved="moved OR neighbour > lowest",
    )
    while link_count:
        for _ in range(_STAR_CONTRACTION_STEPS):
            links = (
                links.selectExpr(
                    *keys,
                    "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)",
                )
                .selectExpr("*", min_neighbour_expr)
                .filter("neighbour > node")
                .selectExpr(
                    *keys,
                    "lowest < node AS moved",
                    "least(node, lowest) AS neighbour",
                    "neighbour AS node",
                )
                .selectExpr("*", min_neighbour_expr)
                .withColumns(small_star_cols)
                .selectExpr(*keys, "node", "lowest AS neighbour", "moved")
            )
        with window_chain(links.distinct(), link_count) as chain:
            links = scratch.write(chain, links.sparkSession)
        if links.filter("moved").isEmpty():
            break
    return links.drop("moved")


def _deduplicate_links(links: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate links, directing each link from its higher node to its lower one."""
    endpoints = [
        "greatest(node, neighbour) AS node",
        "least(node, neighbour) AS neighbour",
    ]
    return (
        links.filter("node != neighbour")
        .selectExpr(*market_keys(links), *endpoints)
        .distinct()
    )


def _pick_random_representatives(links: DataFrame, step: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest random priority in this step."""

    def random_priority(column: str) -> Column:
        return random_long(F.lit(step), "merge", column)

    candidate = F.when(
        random_priority("node") < random_priority("neighbour"), F.col("node")
    ).otherwise(F.col("neighbour"))
    endpoints = F.explode(F.array("node", "neighbour"))
    candidates = links.select(
        *market_keys(links), candidate.alias("option"), endpoints.alias("node")
    )
    return candidates.groupBy(*market_keys(links, "node")).agg(
        F.min_by("option", random_priority("option")).alias("neighbour")
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    targets = merges.withColumnRenamed("neighbour", "target").withColumnRenamed(
        "node", column
    )
    joined = join_groups(df, targets, market_keys(df, column), "left")
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)
