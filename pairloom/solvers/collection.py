"""Batch solving of independent markets of varying sizes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pairloom.plans.scratch import ScratchTables, materialize
from pairloom.plans.settings import get_max_component_rows
from pairloom.solvers import in_task, maximum, rounds, shortlists

Solver = Callable[[DataFrame], DataFrame]


class MarketCollection:
    """The ``edges`` of multiple markets, each routed to a solver based on its row count.

    Small markets are shuffled once and solved in parallel within tasks, so no market waits on another's
    rounds. Larger markets use the distributed solvers. Both paths apply the same matching
    rules. Every method returns a materialized DataFrame of pairs.
    """

    def __init__(self, edges: DataFrame) -> None:
        self.edges = materialize(edges)
        # Markets above a quarter of the component row limit are faster to prune on the cluster first.
        max_market_rows = get_max_component_rows(edges.sparkSession) // 4
        self._small, self._large = in_task.split_by_size(
            self.edges, max_market_rows, ScratchTables()
        )

    def by_rounds(self, algorithm: str = rounds.LARGE) -> DataFrame:
        """Compute each market's stable matching with the given round-based algorithm."""
        return self._solve(
            lambda edges: rounds.solve_in_tasks(edges, algorithm).pairs,
            lambda edges: rounds.solve(edges, algorithm).pairs,
        )

    def optimal(self) -> DataFrame:
        """Compute each market's proposer-optimal stable matching, breaking ties by lowest id."""
        return self._solve(
            shortlists.optimal_matching_in_tasks, shortlists.optimal_matching
        )

    def maximum(self) -> DataFrame:
        """Compute a maximum matching for each market. It may be unstable, and only its size is deterministic."""
        return self._solve(
            maximum.maximum_matching_in_tasks, maximum.any_largest_matching
        )

    def _solve(self, in_task_solver: Solver, distributed_solver: Solver) -> DataFrame:
        pairs = in_task_solver(self._small)
        return materialize(
            pairs
            if self._large is None
            else pairs.unionByName(distributed_solver(self._large))
        )
