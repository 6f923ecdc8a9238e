"""Rank aggregation over many short preference lists with ties. ``prefs`` holds the lists of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.sql import columns
from pairloom.operators.preferences import entries, apply_per_list
from pairloom.plans.groups import Groups, join_groups


def learn_appeal(prefs: DataFrame, prior: float = 1.5) -> DataFrame:
    """Return the number of ``entries`` and an ``appeal`` score between -1 and 1 for each ``candidate_id``.

    The score is a normalized Borda count: the fraction of other entries ranked below the candidate minus the
    fraction ranked above it, averaged over its lists. ``prior`` is a pseudocount of fully tied lists that shrinks
    the scores of rarely listed candidates towards 0.
    """
    positions_df = apply_per_list(
        prefs, lambda df, lists: lists.place(entries(df), "pref_rank", "candidate_id")
    )
    appeal_sql = f"sum((length - 1 - tie_end - tie_pos) / length) / (sum((length - 1) / length) + {prior}D)"
    # Round so that floating-point summation order does not break ties between equal scores.
    return positions_df.groupBy("candidate_id").agg(
        F.expr("count(*) AS entries"), F.expr(f"round({appeal_sql}, 9) AS appeal")
    )


def agreement(prefs: DataFrame, appeal: DataFrame) -> DataFrame:
    """Return one row with the number of ``lists`` with multiple ranks and their mean ``agreement`` with ``appeal``.

    A list's agreement is the fraction of its untied pairs that are concordant with appeal, with equal appeal
    counting as half. Pairs are counted without a self-join: any two ranks first differ at exactly one bit, so for
    each bit a running sum ordered by appeal compares the better and worse halves of each block of ranks.
    """
    scored_df = join_groups(
        entries(prefs),
        appeal.select("candidate_id", "appeal"),
        ["candidate_id"],
        "left",
    )
    rates_df = Groups.of(prefs, ["agent_id"]).each(
        scored_df.fillna({"appeal": 0}), _compute_agreement_rates
    )
    return rates_df.agg(F.count("*").alias("lists"), F.avg("share").alias("agreement"))


def _compute_agreement_rates(valued: DataFrame, lists: Groups) -> DataFrame:
    ranked_df = lists.attach(
        lists.rank(valued, "pref_rank", "candidate_id"), choices=F.max("choice_no")
    )
    half_counts_df = (
        ranked_df.filter("choices > 1")
        .withColumn(
            "digit", F.expr("explode(sequence(0, length(bin(choices - 1)) - 1))")
        )
        .withColumns(
            columns(
                block="shiftright(choice_no - 1, digit + 1)",
                worse="getbit(choice_no - 1, digit)",
            )
        )
        .groupBy("agent_id", "digit", "block", "appeal")
        .agg(F.expr("sum(1 - worse) AS better"), F.expr("sum(worse) AS worse"))
    )
    agg_exprs = [
        "sum(better * (worse_so_far - worse / 2)) AS agreed",
        "double(sum(better)) * sum(worse) AS pairs",
    ]
    block_counts_df = (
        lists.within("digit", "block")
        .running(half_counts_df, ["appeal"], {"worse_so_far": F.col("worse")})
        .groupBy("agent_id", "digit", "block")
        .agg(*map(F.expr, agg_exprs))
    )
    return block_counts_df.groupBy("agent_id").agg(
        F.expr("sum(agreed) / sum(pairs) AS share")
    )
