"""Instance files, one per market: a header starting with n, then n proposer lists and n acceptor lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions import tokens
from pairloom.functions.sql import columns
from pairloom.model import AGENT_KEYS, MARKET_KEY, on_side, side_name
from pairloom.operators.preferences import mutual_pairs, summarize_entries
from pairloom.plans.folders import list_input_files
from pairloom.plans.groups import Groups, union_by_name
from pairloom.plans.scratch import materialize
from pairloom.sources.list_files import FILE_NAMES
from pairloom.sources.nested_lists import explode_tokens

CONFIG_FILE_NAME = "config.txt"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as (instance_id, line_no, line_text) rows, using the file name as the id.

    Large files are read in parallel splits. Spark skips zero-byte files when scanning, so a blank
    line 0 is added for every listed file, which allows empty files to be reported.
    """
    raw_df = spark.read.text(folder, lineSep="\n")
    lines_with_offsets = raw_df.select(
        _extract_file_name(F.col("_metadata.file_path")).alias("instance_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("offset"),
        F.col("value").alias("line_text"),
    )
    lines_with_offsets = materialize(lines_with_offsets)
    lines = Groups.of(lines_with_offsets, ["instance_id"]).number(
        lines_with_offsets, ["split", "offset"], "line_no", start=1
    )
    placeholder_lines = materialize(list_input_files(raw_df)).select(
        _extract_file_name(F.col("path")), F.lit(0), F.lit("")
    )
    return lines.select("instance_id", "line_no", "line_text").union(placeholder_lines)


def write_folders(lines: DataFrame, folder: str) -> None:
    """Write ``Instances.list_lines`` as text to a new folder, partitioned as ``instance_id=ID/file_name=NAME``."""
    sorted_lines = lines.orderBy("instance_id", "file_name", "out_line_no")
    sorted_lines.drop("out_line_no").write.partitionBy("instance_id", "file_name").text(
        folder
    )


def _extract_file_name(uri: Column) -> Column:
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's ``n``, ``list_count`` and ``status`` ('empty', 'header', 'count', 'token' or 'ok').

    Only a few numbers per line are shuffled, not the line text.
    """
    return _get_file_statuses(_annotate_lines(lines))


def _annotate_lines(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``ordinal`` over each file's non-blank lines, plus file-level validation columns."""
    text = F.col("text")
    flagged_lines = lines.select(
        "instance_id", "line_no", tokens.trim_whitespace("line_text").alias("text")
    ).withColumns(
        {
            "blank": text == "",
            "faulty": ~tokens.is_token_list(text),
            "number": tokens.parse_number(tokens.first_word(text)),
        }
    )
    file_aggs = columns(
        n="min(IF(ordinal = 1, number, NULL))",
        filled="max(ordinal)",
        bad_line_no="min(IF(faulty AND ordinal > 1, line_no, NULL))",
    )
    status = """CASE WHEN filled = 0 THEN 'empty'
                     WHEN n IS NULL THEN 'header'
                     WHEN filled - 1 - n != n THEN 'count'
                     WHEN bad_line_no IS NOT NULL THEN 'token'
                     ELSE 'ok' END"""

    def add_file_stats(df: DataFrame, file_groups: Groups) -> DataFrame:
        return file_groups.attach(
            file_groups.running(df, ["line_no"], columns(ordinal="int(NOT blank)")),
            **file_aggs,
        )

    annotated_lines = (
        Groups.of(lines, ["instance_id"])
        .each(flagged_lines, add_file_stats)
        .withColumn("status", F.expr(status))
    )
    return annotated_lines.filter("NOT blank OR filled = 0").drop(
        "line_no", "blank", "faulty", "number"
    )


def _get_file_statuses(annotated_lines: DataFrame) -> DataFrame:
    detail_exprs = [
        "greatest(filled - 1, 0) AS list_count",
        "IF(status = 'token', bad_line_no, NULL) AS bad_line_no",
    ]
    return (
        annotated_lines.filter("ordinal <= 1")
        .selectExpr("instance_id", "status", "n", *detail_exprs)
        .distinct()
    )


class Instances:
    """A collection of instance files, given as (instance_id, line_no, line_text) rows in any order.

    Lines are numbered and validated in a single shuffle by file, then materialized. Blank lines are ignored.
    """

    def __init__(self, lines: DataFrame) -> None:
        self.spark = lines.sparkSession
        self._lines = materialize(_annotate_lines(lines))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Instances:
        """Read instances from the text files in a folder."""
        return cls(read_lines(spark, folder))

    def checks(self) -> DataFrame:
        """Return the ``validate_files`` result for each file."""
        return _get_file_statuses(self._lines)

    def invalid(self) -> DataFrame:
        """Return the validation results for files that cannot be solved."""
        return self.checks().filter("status != 'ok'")

    def misshapen(self) -> DataFrame:
        """Return the validation results for files that cannot be split into a config and two list files."""
        return self.invalid().filter("status != 'token'")

    def headers(self) -> DataFrame:
        """Return the ``market_id``, trimmed header (``config``) and ``n`` of each valid file."""
        headers = self._lines.filter("status = 'ok' AND ordinal = 1")
        return headers.selectExpr(f"instance_id AS {MARKET_KEY}", "text AS config", "n")

    def agents(self) -> DataFrame:
        """Return the agents in the valid files, numbered from 1 on each side."""
        return self._lists().drop("tokens")

    def prefs(self, repeats: bool = False) -> DataFrame:
        """Return the lists in the valid files as ``prefs`` with ``pos``, one market per file."""
        return explode_tokens(self._lists(), repeats)

    def edges(self) -> DataFrame:
        """Return the mutual pairs in the valid files, without ``pos``."""
        return mutual_pairs(self.prefs(repeats=True).drop("pos"))

    def list_lines(self) -> DataFrame:
        """Convert each structurally valid file to the lines of a config and two list files. Tokens are not validated."""
        is_header = F.col("ordinal") == 1
        file_name = F.coalesce(
            *[F.when(on_side(side), name) for side, name in FILE_NAMES.items()]
        )
        prefixed_text = F.concat("agent_id", F.lit(": "), "text")
        return self._owned("status IN ('ok', 'token')").select(
            "instance_id",
            F.when(is_header, CONFIG_FILE_NAME).otherwise(file_name).alias("file_name"),
            F.greatest("agent_id", F.lit(1)).alias("out_line_no"),
            F.when(is_header, F.col("text")).otherwise(prefixed_text).alias("out_text"),
        )

    def profile(self) -> DataFrame:
        """Return each valid file's header with the observed incompleteness and tie rates of its lists."""
        prefs = materialize(self.prefs().drop("pos"))
        mutual = mutual_pairs(prefs).select(MARKET_KEY, F.lit(1).alias("mutual_pairs"))
        totals = (
            union_by_name(summarize_entries(prefs), mutual)
            .groupBy(MARKET_KEY)
            .agg(
                *[
                    F.expr(f"nvl(sum({name}), 0) AS {name}")
                    for name in ("entries", "ties", "mutual_pairs")
                ]
            )
        )
        shares = columns(
            incomplete_share="1 - mutual_pairs / (double(n) * n)",
            tie_share="try_divide(ties, entries - 2 * n)",
        )
        return self.headers().join(totals, MARKET_KEY).withColumns(shares).drop("ties")

    def _owned(self, condition: str) -> DataFrame:
        agent_columns = {
            "side": side_name(F.expr("ordinal <= n + 1")),
            "agent_id": F.expr("(ordinal - 2) % n + 1"),
        }
        return self._lines.filter(condition).withColumns(agent_columns)

    def _lists(self) -> DataFrame:
        lines = self._owned("status = 'ok' AND ordinal > 1")
        return lines.select(
            F.col("instance_id").alias(MARKET_KEY),
            *AGENT_KEYS,
            tokens.parse_tokens("text").alias("tokens"),
        )
