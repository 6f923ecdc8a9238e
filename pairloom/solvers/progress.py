"""State tracking shared by the iterative solvers, which decide a table of pairs incrementally.

Each solver step processes the undecided rows, grouped by one side's agents. Several steps form one Spark plan,
an *epoch*, whose result is checkpointed to the shared directory. The undecided set shrinks quickly at first.
By the time it *stalls*, it has split into independent components, since decided agents no longer connect
their neighbours. Components that are small enough are then solved inside individual tasks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.model import ACCEPTOR, PROPOSER, SIDES, market_keys
from pairloom.plans.groups import (
    GroupTransform,
    join_groups,
    detect_skew,
    union_by_name,
)
from pairloom.plans.packing import pack_columns
from pairloom.plans.scratch import ScratchTables
from pairloom.plans.settings import (
    MAX_COMPONENT_ROWS_KEY,
    get_max_component_rows,
    get_max_stalled_rows,
    window_chain,
)
from pairloom.solvers import in_task
from pairloom.solvers.components import with_pieces

log = logging.getLogger(__name__)

# An epoch has stalled if more than this fraction of its input stays undecided. Epochs with hot keys are shorter.
_SLOW, _SLOW_IF_HOT = 0.5, 0.85
_FRESH = "_fresh"


class SolverProgress:
    """Track the decided and undecided pairs of an iterative solver.

    Rows that satisfy the SQL condition ``decided`` after an epoch are excluded from later steps. The others are
    in ``rest``, whose row count is ``size``. Set ``resumed`` if the input already has decided rows. DataFrames
    obtained from this object, or written to its ``scratch``, stay readable until its next epoch ends. A large
    ``rest`` is shuffled in bundles, with its small columns bit-packed to the widths given in ``bits``.
    """

    def __init__(
        self,
        pairs: DataFrame,
        decided: str,
        resumed: bool = False,
        bits: Mapping[str, int] | None = None,
    ) -> None:
        self._bits = bits or {}
        self._spark = pairs.sparkSession
        self._decided = F.expr(decided)
        self.scratch = ScratchTables()
        self.rest = pairs.filter(~self._decided) if resumed else pairs
        # Decided rows are either kept with their backing table (_parked) or rewritten by the next epoch (_carried).
        self._parked: list[tuple[DataFrame, DataFrame]] = []
        self._carried = [pairs.filter(self._decided)] if resumed else []
        self._fresh: list[DataFrame] = []
        self.turns = self._epochs = self._next_split = 0
        self._size_before, self.stalled = math.inf, False
        self.size = self._find_hot_groups()

    @property
    def hot(self) -> bool:
        """Whether any agent is a hot key, with too many rows for one task."""
        return any(groups.hot for groups in self.groups.values())

    @property
    def unchanged(self) -> bool:
        """Whether the last epoch neither decided nor dropped a row."""
        return self.size == self._size_before

    @property
    def shrunk_by(self) -> float:
        """Number of rows the last epoch decided or dropped; infinite after the first epoch."""
        return self._size_before - self.size

    def decided(self) -> DataFrame:
        """Return all rows decided by epochs or in-task solvers."""
        return union_by_name(*[df for df, _ in self._parked], *self._carried)

    def newly_decided(self) -> DataFrame:
        """Return the rows decided since the start of the last epoch."""
        return union_by_name(*self._fresh)

    def rows(self) -> DataFrame:
        """Return both the decided and undecided rows."""
        return union_by_name(self.decided(), self.rest) if self.size else self.decided()

    def by(self, side: str, step: GroupTransform) -> None:
        """Add a step to the current epoch that transforms the undecided rows, grouped by one side's agents."""
        groups = replace(self.groups[side], size=self.size).bundled()
        if self.size > get_max_stalled_rows(self._spark):
            self.rest, step = pack_columns(self.rest, step, self._bits)
        self.rest = groups.each(
            self.scratch.write(self.rest) if groups.hot else self.rest, step
        )

    def play_epoch(
        self, num_turns: int, by_acceptor: GroupTransform, by_proposer: GroupTransform
    ) -> None:
        """Run ``num_turns`` steps per side, checkpoint the result and separate out the decided rows.

        With hot keys only one turn runs, since long lists shrink first and may soon no longer need splitting.
        """
        for _ in range(1 if self.hot else num_turns):
            self.by(ACCEPTOR, by_acceptor)
            self.by(PROPOSER, by_proposer)
            self.turns += 1
        epoch_result = union_by_name(
            self.rest.withColumn(_FRESH, F.lit(True)), *self._carried
        )
        with (
            nullcontext(epoch_result)
            if self.hot
            else window_chain(epoch_result, self.size)
        ) as plan:
            checkpoint = self.scratch.write(plan, self._spark)
        self.scratch.keep_only(checkpoint, *[table for _, table in self._parked])

        self._size_before = self.size if self._epochs else math.inf
        self._epochs += 1
        total_rows, self.size = checkpoint.agg(
            F.count("*"), F.count_if(~self._decided)
        ).first()
        self.stalled = (
            self.size > (_SLOW_IF_HOT if self.hot else _SLOW) * self._size_before
        )
        log.info("epoch %d leaves %d pairs undecided", self._epochs, self.size)

        # Rewrite decided rows only while that is cheap. The undecided set halves for each checkpoint retained.
        decided = checkpoint.filter(self._decided)
        self.rest = checkpoint.filter(~self._decided).drop(_FRESH)
        self._carried, self._fresh = [decided.drop(_FRESH)], [
            decided.filter(_FRESH).drop(_FRESH)
        ]
        if total_rows > 2 * self.size:
            self._parked.append((self._carried.pop(), checkpoint))
        if self.hot:
            self._find_hot_groups()

    def finish_stalled_pieces(
        self,
        local_solver: in_task.ArrowTransform,
        unless: Column | None = None,
        **extra_columns: Column,
    ) -> None:
        """If the last epoch stalled, run ``local_solver`` on each connected component that fits in a task.

        A component is left unchanged if ``unless`` holds for any row of its result. Computing the components
        costs about as much as a few epochs, so retries back off exponentially while any remain.
        ``extra_columns`` are added to the solver's input.
        """
        max_rows = get_max_component_rows(self._spark)
        if not (self.stalled and max_rows and self._epochs >= self._next_split):
            return
        self._next_split = 2 * self._epochs
        small, large = in_task.split_by_size(
            with_pieces(self.rest, self.scratch), max_rows, self.scratch
        )
        solved = in_task.apply_per_component(
            small.withColumns(extra_columns) if extra_columns else small, local_solver
        )
        finished = self.scratch.write(solved.select(*small.columns))
        remaining = []
        if large is not None:
            log.warning(
                "a market shrinks slowly and has pieces larger than %s allows",
                MAX_COMPONENT_ROWS_KEY,
            )
            remaining.append(large)
        if unless is not None and not finished.filter(unless).isEmpty():
            keys = in_task.get_component_keys(small)
            rejected_components = finished.filter(unless).select(*keys).distinct()
            remaining.append(
                self.scratch.write(
                    join_groups(small, rejected_components, keys, "semi")
                )
            )
            finished = self.scratch.write(
                join_groups(finished, rejected_components, keys, "anti")
            )
        self._fresh.append(finished.drop(in_task.PIECE))
        self._parked.append((self._fresh[-1], finished))
        self.rest = (
            union_by_name(*remaining).drop(in_task.PIECE)
            if remaining
            else self.rest.limit(0)
        )
        self.size = self.rest.count() if remaining else 0

    def _find_hot_groups(self) -> int:
        row_count, groups = detect_skew(
            self.rest,
            [market_keys(self.rest, f"{side}_id") for side in SIDES],
            self.scratch,
        )
        self.groups = dict(zip(SIDES, groups))
        return row_count
