"""Lists stored as one array per agent: ``agent_id``, ``is_proposer``, ``prefs array<(pref_rank, candidate_id)>``.

Each list is processed within its own row, so flattening needs no window function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.model import (
    AGENT_KEYS,
    order_keys_for_sort,
    is_entry,
    market_keys,
    side_name,
)
from pairloom.operators.preferences import entries_and_owners, apply_per_list

_VALID_ENTRY_PREDICATE = "e -> e.candidate_id IS NOT NULL AND e.pref_rank IS NOT NULL"


def nest_preferences(prefs: DataFrame) -> DataFrame:
    """Return one row per agent, with a ``prefs`` array sorted by rank and candidate, and its size as ``entries``."""
    agent_keys = market_keys(prefs, *AGENT_KEYS)
    elements = F.collect_list(
        F.when(is_entry(), F.struct("pref_rank", "candidate_id"))
    ).alias("elements")
    lists = apply_per_list(
        prefs,
        lambda df, _: entries_and_owners(df)
        .groupBy(*order_keys_for_sort(agent_keys))
        .agg(elements),
    )
    return lists.selectExpr(
        *agent_keys,
        "bigint(size(elements)) AS entries",
        "sort_array(elements) AS prefs",
    )


def explode_preferences(lists: DataFrame) -> DataFrame:
    """Explode nested lists into ``prefs``, with ``pos`` as the 0-based index in the stored array.

    Elements that are null or have a null field are skipped, and duplicate candidates keep their first occurrence.
    The side may be given as ``is_proposer`` or as ``side``, which ``nest_preferences`` returns.
    """
    entries_expr = f"filter(transform(prefs, (e, i) -> struct(e.candidate_id, bigint(i) AS pos, e.pref_rank)), {_VALID_ENTRY_PREDICATE})"
    return _explode_first_occurrences(
        _deduplicate_lists(lists)
        .withColumn("mentions", F.expr(entries_expr))
        .drop("prefs")
    )


def explode_tokens(lists: DataFrame, repeats: bool = False) -> DataFrame:
    """Explode an array of signed ``tokens`` into one (candidate_id, pos, pref_rank) row per entry.

    Ranks and positions are assigned before candidates are deduplicated. Setting ``repeats`` keeps duplicates,
    which is faster and does not affect operators on ``prefs``, since the first occurrence has the best rank.
    """
    tie_starts_expr = "array_compact(transform(tokens, (token, i) -> IF(i = 0 OR token > 0, i, NULL)))"
    ranks_expr = "flatten(transform(starts, (at, i) -> array_repeat(i + 1L, nvl(get(starts, i + 1), size(tokens)) - at)))"
    ranked = lists.withColumn("starts", F.expr(tie_starts_expr)).withColumn(
        "ranks", F.expr(ranks_expr)
    )
    agent_columns = [name for name in lists.columns if name != "tokens"]
    if repeats:
        exploded = ranked.selectExpr(
            *agent_columns, "posexplode_outer(arrays_zip(tokens, ranks)) AS (i, e)"
        )
        return exploded.selectExpr(
            *agent_columns,
            "abs(e.tokens) AS candidate_id",
            "bigint(i) AS pos",
            "e.ranks AS pref_rank",
        )
    entry_expr = (
        "struct(abs(tokens[i]) AS candidate_id, bigint(i) AS pos, rank AS pref_rank)"
    )
    return _explode_first_occurrences(
        ranked.selectExpr(
            *agent_columns, f"transform(ranks, (rank, i) -> {entry_expr}) AS mentions"
        )
    )


def audit(lists: DataFrame) -> DataFrame:
    """Report per-agent data quality issues that would affect a solver that does not validate its input.

    ``broken`` counts elements that are null or have a null field. Among the remaining elements, ``repeats``
    counts duplicate candidates, ``in_order`` is true if ranks are non-decreasing, and ``dense`` is true if
    they start at 1 and have no gaps.
    """
    with_valid_entries = _deduplicate_lists(lists).withColumn(
        "sound", F.expr(f"nvl(filter(prefs, {_VALID_ENTRY_PREDICATE}), array())")
    )
    return with_valid_entries.withColumn("ranks", F.col("sound.pref_rank")).selectExpr(
        *market_keys(lists, *AGENT_KEYS),
        "bigint(nvl(array_size(prefs), 0)) AS elements",
        "bigint(nvl(array_size(prefs), 0) - size(sound)) AS broken",
        "bigint(size(sound) - size(array_distinct(sound.candidate_id))) AS repeats",
        "ranks = sort_array(ranks) AS in_order",
        "size(ranks) = 0 OR array_min(ranks) = 1 AND array_max(ranks) = size(array_distinct(ranks)) AS dense",
    )


def _deduplicate_lists(lists: DataFrame) -> DataFrame:
    if "side" not in lists.columns:
        lists = lists.withColumn("side", side_name(F.col("is_proposer")))
    keys = market_keys(lists, *AGENT_KEYS)
    return lists.select(*keys, "prefs").dropDuplicates(keys)


def _explode_first_occurrences(lists: DataFrame) -> DataFrame:
    """Explode ``mentions`` to each candidate's first (candidate_id, pos, pref_rank). An empty list yields a row of nulls."""
    first_occurrences_expr = "filter(mentions, (e, i) -> i = 0 OR mentions[i - 1].candidate_id != e.candidate_id)"
    sorted_lists = lists.withColumn("mentions", F.sort_array("mentions"))
    return sorted_lists.selectExpr("*", f"inline_outer({first_occurrences_expr})").drop(
        "mentions"
    )
