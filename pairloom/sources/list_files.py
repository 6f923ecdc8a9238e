"""List files: one text file per side, with a line such as ``7: 4 -9 2`` for each agent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pairloom.functions import tokens
from pairloom.model import (
    ACCEPTOR,
    AGENT_KEYS,
    ENTRY_KEYS,
    PROPOSER,
    order_keys_for_sort,
    is_entry,
    on_side,
)
from pairloom.plans.folders import exists
from pairloom.plans.groups import join_groups, explode_range
from pairloom.plans.scratch import materialize
from pairloom.sources.nested_lists import nest_preferences, explode_tokens

# Conventional file name for each side.
FILE_NAMES = {PROPOSER: "men.list", ACCEPTOR: "women.list"}


@dataclass(frozen=True)
class ParsedLists:
    """Parse result: valid ``lists`` with ``tokens`` per agent, and the original ``rejected`` lines with a ``reason``."""

    lists: DataFrame
    rejected: DataFrame

    def prefs(self, repeats: bool = False) -> DataFrame:
        """Return the valid lists as ``prefs`` with ``pos``."""
        return explode_tokens(self.lists, repeats)


def read_lists(spark: SparkSession, folder: str) -> ParsedLists:
    """Read and parse a folder's two list files, each a single file or a folder of part files.

    Also supports the partitioned layout of a converted instance, where names are prefixed with ``file_name=``.
    """
    is_partitioned = exists(spark, f"{folder}/file_name={FILE_NAMES[PROPOSER]}")
    return parse_lines(
        read_lines(spark.read, folder, "file_name=" if is_partitioned else "")
    )


def read_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, prefix: str = ""
) -> DataFrame:
    """Read a folder's list files as (side, line_text) rows, using ``spark.read`` or ``spark.readStream``."""
    proposers, acceptors = (
        reader.text(f"{folder}/{prefix}{name}", lineSep="\n").selectExpr(
            f"'{side}' AS side", "value AS line_text"
        )
        for side, name in FILE_NAMES.items()
    )
    return proposers.unionByName(acceptors)


def write_lines(lines: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write (side, line_text) rows as a folder's two list files.

    Readers strip a byte order mark (BOM) at the start of a file, so lines starting with one get a leading space.
    """
    escaped_text = F.when(
        F.col("line_text").startswith("\ufeff"), F.concat(F.lit(" "), "line_text")
    )
    for side, name in FILE_NAMES.items():
        lines.filter(on_side(side)).select(
            F.coalesce(escaped_text, "line_text")
        ).write.mode(mode).text(f"{folder}/{name}")


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Add ``agent_id`` and ``tokens`` to each line, and a ``reason`` if it is malformed.

    The reason is the first failed check: 'blank', 'colon' (not exactly one), 'id' or 'token'.
    """
    parts = F.col("parts")
    agent_id = tokens.parse_number(tokens.trim_whitespace(parts[0]))
    list_text = F.get(parts, 1)
    reason = (
        F.when(tokens.trim_whitespace("line_text") == "", "blank")
        .when(F.size(parts) != 2, "colon")
        .when(agent_id.isNull(), "id")
        .when(~tokens.is_token_list(list_text), "token")
    )
    fields = {
        "agent_id": agent_id,
        "tokens": tokens.parse_tokens(list_text),
        "reason": reason,
    }
    return (
        lines.withColumn("parts", F.split("line_text", ":", 3))
        .withColumns(fields)
        .drop("parts")
    )


def aggregate_lists(tokenized_lines: DataFrame) -> DataFrame:
    """Aggregate well-formed lines per agent into ``line_count``, ``conflicting`` and ``tokens`` (null on conflict).

    Lines agree if and only if their min equals their max, so the aggregation state is just two lists per agent.
    """
    return _aggregate_lines(tokenized_lines.filter("reason IS NULL"))


def parse_lines(lines: DataFrame) -> ParsedLists:
    """Parse (side, line_text) rows. An agent's equal lines are deduplicated; differing ones are rejected as 'conflict'.

    A single table is materialized, holding each agent's tokens and the text of malformed lines. The text of
    conflicting lines is looked up lazily in ``lines`` when ``rejected`` is read.
    """
    malformed = F.when(F.col("reason").isNotNull(), F.struct(*lines.columns, "reason"))
    parsed = materialize(
        _aggregate_lines(
            tokenize_lines(lines).withColumn("malformed", malformed), "malformed"
        )
    )
    lists = parsed.filter("malformed IS NULL")
    malformed_lines = explode_range(
        parsed.select("malformed", "line_count").dropna(), F.col("line_count"), "copy"
    )

    keyed_lines = lines.withColumn(
        "agent_id",
        tokens.parse_number(
            tokens.trim_whitespace(F.substring_index("line_text", ":", 1))
        ),
    )
    conflicting_agent_lines = join_groups(
        keyed_lines,
        lists.filter("conflicting").select(*AGENT_KEYS, "conflicting"),
        AGENT_KEYS,
    )
    # Referencing a joined column prevents the expensive token validation from being pushed below the join.
    conflicts = (
        tokenize_lines(conflicting_agent_lines)
        .filter("IF(conflicting, reason, '') IS NULL")
        .select(*lines.columns)
    )
    rejected = malformed_lines.select("malformed.*").unionByName(
        conflicts.withColumn("reason", F.lit("conflict"))
    )
    return ParsedLists(
        lists.filter("NOT conflicting").select(*AGENT_KEYS, "tokens"), rejected
    )


def _aggregate_lines(tokenized_lines: DataFrame, *extra_keys: str) -> DataFrame:
    is_consistent = F.min("tokens") == F.max("tokens")
    return tokenized_lines.groupBy(*order_keys_for_sort(AGENT_KEYS), *extra_keys).agg(
        F.count("*").alias("line_count"),
        (~is_consistent).alias("conflicting"),
        F.when(is_consistent, F.min("tokens")).alias("tokens"),
    )


def write_lists(prefs: DataFrame, folder: str) -> DataFrame:
    """Write ``prefs`` as two list files and return the lines. Skips the rows reported by ``find_unwritable_entries``."""
    candidate = F.expr("IF(candidate_id > 0, candidate_id, NULL)")
    lists = nest_preferences(
        prefs.filter("agent_id > 0").withColumn("candidate_id", candidate)
    )
    lines = materialize(
        format_lines(lists.withColumn("tokens", tokens.encode_ties(F.col("prefs"))))
    )
    write_lines(lines, folder)
    return lines


def format_lines(lists: DataFrame) -> DataFrame:
    """Format lists of ``tokens`` as (side, agent_id, line_text) rows."""
    text = F.concat_ws(
        " ", F.concat("agent_id", F.lit(":")), F.col("tokens").cast("array<string>")
    )
    return lists.select(*AGENT_KEYS, text.alias("line_text"))


def find_unwritable_entries(prefs: DataFrame) -> DataFrame:
    """Return owners and entries with ids below 1, with a ``reason``. List files cannot hold them, as signs encode ties."""
    entries = prefs.withColumn(
        "candidate_id", F.when(is_entry(), F.col("candidate_id"))
    ).select(*ENTRY_KEYS)
    reason = F.expr("IF(agent_id < 1, 'owner_below_1', 'candidate_below_1')")
    return (
        entries.filter("agent_id < 1 OR candidate_id < 1")
        .distinct()
        .withColumn("reason", reason)
    )
