"""Stable matching with ties and incomplete lists on Apache Spark.

This module exports the core API, from reading preference lists to verifying a matching. See ``pairloom.model``
for the input and output schemas.
"""

from pairloom.jobs.collections import (
    convert_instances,
    match_instances,
    match_markets,
    match_random_markets,
)
from pairloom.operators.audit import InvalidMatching, blocking_pairs, verify
from pairloom.operators.preferences import both_sides, listed_pairs, mutual_pairs
from pairloom.plans.scratch import materialize, scratch_scope
from pairloom.plans.settings import parallelism
from pairloom.solvers.shortlists import match_with_seats, optimal_matching
from pairloom.sources.instance_files import Instances
from pairloom.sources.list_files import read_lists, write_lists

__all__ = [
    "Instances",
    "InvalidMatching",
    "blocking_pairs",
    "both_sides",
    "convert_instances",
    "listed_pairs",
    "match_instances",
    "match_markets",
    "match_random_markets",
    "match_with_seats",
    "materialize",
    "mutual_pairs",
    "optimal_matching",
    "parallelism",
    "read_lists",
    "scratch_scope",
    "verify",
    "write_lists",
]
