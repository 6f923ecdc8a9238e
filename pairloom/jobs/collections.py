"""Batch jobs that process multiple markets, either read from instance files or randomly generated."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions import tokens
from pairloom.model import MARKET_KEY, PAIR_KEYS
from pairloom.operators.audit import InvalidMatching, verify
from pairloom.operators.preferences import mutual_pairs
from pairloom.plans.folders import require_path_absent
from pairloom.plans.groups import union_by_name
from pairloom.plans.scratch import materialize
from pairloom.solvers import rounds
from pairloom.solvers.collection import MarketCollection
from pairloom.sources import generator, instance_files
from pairloom.sources.instance_files import Instances
from pairloom.sources.nested_lists import explode_tokens
from pairloom.sources.pair_files import write_pairs
from pairloom.sources.tables import save

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SolvedMarkets:
    """Matched ``pairs`` for multiple markets, and a ``report`` with each market's size and verification result."""

    pairs: DataFrame
    report: DataFrame


def match_markets(
    prefs: DataFrame, markets: DataFrame, algorithm: str = rounds.LARGE
) -> SolvedMarkets:
    """Solve and verify every market in ``prefs``. ``markets`` lists all markets, including those with no pairs."""
    collection = MarketCollection(mutual_pairs(prefs))
    pairs = collection.by_rounds(algorithm)
    report = materialize(verify(pairs, collection.edges, markets=markets))
    totals = report.selectExpr(
        "count(*) AS markets", "sum(pairs) AS pairs", "count_if(NOT valid) AS invalid"
    ).first()
    log.info("matched a collection: %s", totals.asDict())
    if totals.invalid:
        raise InvalidMatching(
            f"not a stable matching: {report.filter('NOT valid').first().asDict()}"
        )
    return SolvedMarkets(pairs, report)


def match_instances(
    instances: Instances, out: str | None = None, algorithm: str = rounds.LARGE
) -> SolvedMarkets:
    """Solve valid instances. If ``out`` is set, write ``pairs`` (clustered by instance), ``report`` and ``invalid``."""
    require_path_absent(instances.spark, out)
    result = match_markets(
        instances.prefs(repeats=True), instances.headers(), algorithm
    )
    if out is not None:
        save(instances.invalid(), f"{out}/invalid")
        pairs = result.pairs.selectExpr(f"{MARKET_KEY} AS instance_id", *PAIR_KEYS)
        save(pairs, f"{out}/pairs", cluster_by=["instance_id", "proposer_id"])
        save(
            result.report.withColumnRenamed(MARKET_KEY, "instance_id"), f"{out}/report"
        )
    return result


def convert_instances(
    instances: Instances, out: str, as_folders: bool = False
) -> DataFrame:
    """Split each well-formed instance file into a config and two numbered lists, and return their lines.

    Writes the tables ``lines`` (clustered by instance) and ``refused`` to ``out``. ``as_folders`` also writes one
    directory of text files per instance, which ``match_list_files`` can read, at the cost of many small files.
    """
    require_path_absent(instances.spark, out)
    lines = save(
        instances.list_lines(),
        f"{out}/lines",
        ["instance_id", "file_name", "out_line_no"],
    )
    save(instances.misshapen(), f"{out}/refused")
    if as_folders:
        instance_files.write_folders(lines, f"{out}/folders")
    return lines


def compare_solvers(instances: Instances) -> DataFrame:
    """Count instances, proposers and the pairs matched by each solver, grouped by header ``config``.

    ``basic_pairs`` breaks ties by ID, ``large_pairs`` exploits ties to match more pairs, and ``ceiling_pairs``
    is the size of a maximum matching that ignores stability.
    """
    markets = MarketCollection(instances.edges())
    matchings = {
        "basic_pairs": markets.optimal(),
        "large_pairs": markets.by_rounds(),
        "ceiling_pairs": markets.maximum(),
    }
    combined_df = union_by_name(
        instances.headers(),
        *[
            pairs.select(MARKET_KEY, F.lit(1).alias(name))
            for name, pairs in matchings.items()
        ],
    )
    counts = [F.count(name).alias(name) for name in matchings]
    per_instance_df = combined_df.groupBy(MARKET_KEY).agg(
        F.max("config").alias("config"), F.max("n").alias("proposers"), *counts
    )
    return per_instance_df.groupBy(
        F.array_join(tokens.words("config"), " ").alias("config")
    ).agg(
        F.count("*").alias("instances"),
        *[F.sum(name).alias(name) for name in ["proposers", *matchings]],
    )


def generate_markets(requests: DataFrame, out: str) -> DataFrame:
    """Generate the requested random markets and return their preference lists.

    Writes ``lists``, ``stats`` (per market and side) and ``invalid`` (rejected requests with reasons) to ``out``.
    """
    require_path_absent(requests.sparkSession, out)
    lists = save(generator.generate_lists(requests), f"{out}/lists")
    save(generator.compute_list_stats(lists), f"{out}/stats")
    save(
        generator.validate_requests(requests).filter("reason IS NOT NULL"),
        f"{out}/invalid",
    )
    return lists


def match_random_markets(
    requests: DataFrame, out: str, algorithm: str = rounds.LARGE
) -> tuple[DataFrame, SolvedMarkets]:
    """Run ``generate_markets`` and solve them, also writing a ``report`` and each request's ``pairs`` as text."""
    lists = generate_markets(requests, out)
    result = match_markets(explode_tokens(lists, repeats=True), lists, algorithm)
    write_pairs(result.pairs, f"{out}/pairs")
    save(result.report, f"{out}/report")
    return lists, result
