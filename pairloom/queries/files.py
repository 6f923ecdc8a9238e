"""Queries that read, validate, convert and write the text formats, and generate random markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairloom.functions.tokens import format_tokens
from pairloom.jobs import collections
from pairloom.model import AGENT_KEYS, ENTRY_KEYS, MARKET_KEY, PROPOSER, on_side
from pairloom.plans.folders import resolve_output_dir
from pairloom.plans.groups import join_groups
from pairloom.sources import generator, instance_files, list_files, pair_files
from pairloom.sources.tables import (
    load,
    load_instances,
    load_list_lines,
    load_pairs,
    load_prefs,
    save,
)


def read_preference_lines(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Restore the list files stored in ``list_lines`` and parse them, writing invalid lines to ``rejected``."""
    out = resolve_output_dir(spark, out, "parsed-lists")
    list_files.write_lines(load_list_lines(spark, tables), out)
    parsed_lists = list_files.read_lists(spark, out)
    save(parsed_lists.rejected, f"{out}/rejected")
    return parsed_lists.prefs().select(
        on_side(PROPOSER).alias("is_proposer"),
        "agent_id",
        "candidate_id",
        "pref_rank",
        "pos",
    )


def reject_preference_lines(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Quarantine the invalid lines of ``list_lines`` in ``out`` and return the rejection reason for each."""
    out = resolve_output_dir(spark, out, "quarantine")
    rejected_lines = list_files.parse_lines(load_list_lines(spark, tables)).rejected
    return save(rejected_lines.drop("side"), out).select(
        "line_id", "is_proposer", "reason"
    )


def write_preference_lines(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write both preference tables as list files and return the lines. IDs below 1 are reported in ``left_out``."""
    out = resolve_output_dir(spark, out, "list-files")
    prefs = load_prefs(spark, tables)
    save(list_files.find_unwritable_entries(prefs), f"{out}/left_out")
    return list_files.write_lists(prefs, out)


def read_instance_files(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return the entries of the valid instance files. Invalid files are reported in ``invalid`` with a reason."""
    out = resolve_output_dir(spark, out, "parsed-instances")
    instances = load_instances(spark, tables)
    save(instances.invalid(), f"{out}/invalid")
    prefs_with_headers = join_groups(
        instances.prefs(), instances.headers(), [MARKET_KEY]
    )
    return prefs_with_headers.selectExpr(
        f"{MARKET_KEY} AS instance_id", "config", *ENTRY_KEYS, "pref_rank", "pos"
    )


def check_instance_files(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each instance file as valid, empty, truncated or malformed."""
    return instance_files.validate_files(load(spark, tables, "instance_lines"))


def instance_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return each valid instance's observed incompleteness and tie rates alongside its header values."""
    return (
        load_instances(spark, tables)
        .profile()
        .withColumnRenamed(MARKET_KEY, "instance_id")
    )


def convert_instance_files(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Convert each instance file to a config file and two numbered list files, and return their lines."""
    out = resolve_output_dir(spark, out, "converted")
    return collections.convert_instances(load_instances(spark, tables), out)


def export_pairs(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the placed pairs as (proposer,acceptor) lines and return the result of reading them back."""
    out = resolve_output_dir(spark, out, "pairs")
    pair_files.write_pairs(load_pairs(spark, tables, "placements"), out)
    return pair_files.read_pairs(spark, out)


def generate_preferences(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Generate the random markets in ``market_requests`` and return each agent's preference list as tokens."""
    lists = collections.generate_markets(
        load(spark, tables, "market_requests"), resolve_output_dir(spark, out, "drawn")
    )
    return lists.select(
        lists[MARKET_KEY].alias("request_id"),
        *AGENT_KEYS,
        format_tokens(lists.tokens).alias("tokens"),
    )


def random_market_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean generated list length and tie count per valid request and side, with the requested length."""
    requests = load(spark, tables, "market_requests")
    stats = generator.generate_list_stats(requests).withColumnRenamed(
        MARKET_KEY, "request_id"
    )
    requested_length_expr = "side_size * (1 - p_incomplete) AS asked_length"
    return stats.join(
        generator.validate_requests(requests).selectExpr(
            "request_id", requested_length_expr
        ),
        "request_id",
    )
