"""Secret detection using known regex patterns and statistical randomness tests.

The implementation uses only built-in Spark functions and never shuffles the texts.

A *candidate* is a long run of characters that can appear in a key. Its encoding is the smallest alphabet that
contains it, and the null hypothesis is that its characters were drawn from that alphabet at random. Paths,
identifiers and padding fail a test; candidates that pass every test are reported. Among billions of real keys some
fail by chance, so the cutoff is set by the Benjamini-Hochberg procedure over the whole corpus. It runs separately
for each length bucket, because the tests gain power with length and the proportion of real keys varies by length.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.llm.corpus import select_id_and_text

# Secret kind -> (regex, capture group of the secret, minimum secret length). The group must end the match.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*PATTERNS, RANDOM_KIND]

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Hexadecimal, base32, base36, base62, and standard and URL-safe base64, smallest alphabet first.
_ALPHABETS = [
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    "234567" + string.ascii_uppercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    _BASE62,
    "+/" + _BASE62,
    "-_" + _BASE62,
]
# Numbers and single-case words, with or without separators, are not treated as encoded data.
_PLAIN_TOKEN_PATTERN = r"^(?:[0-9+/_-]+|[A-Z]?[a-z+/_-]+|[A-Z+/_-]+)$"

# P-values are rounded up on a log scale with this many steps per factor of e. The step is capped at _MAX_STEP.
_STEPS_PER_LOG_UNIT = 20
_MAX_STEP = 1000


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.01,
    min_length: int = 20,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of the secrets in each row.

    Offsets are zero-based code points and ends are exclusive. Spans are sorted by start, then in ``SECRET_KINDS``
    order. Each pattern's matches are leftmost and non-overlapping; a match that is too short still consumes its
    text. An assignment's span covers its value, or starts at its keyword if ``whole_matches`` is set. A candidate of
    at least ``min_length`` characters that passes the randomness tests is a ``RANDOM_KIND`` span, unless a pattern
    produced an identical span. Of the distinct candidates rejected as non-random, the expected fraction that are
    actually random is at most about ``false_discovery_rate``.

    Null or empty text has no spans. Every row is scanned, even with a null or duplicate id, and other columns
    are ignored.
    """
    docs = select_id_and_text(docs)
    scan = _build_scanner(docs, false_discovery_rate, min_length, whole_matches)
    return docs.select("doc_id", scan(F.col("text")).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    mask: str = "<SECRET>",
    false_discovery_rate: float = 0.01,
    min_length: int = 20,
) -> DataFrame:
    """Replace each range of ``text`` detected by ``find_secrets`` with ``mask``, keeping all rows and columns.

    Null text and text without secrets are left unchanged.
    """
    text = F.col("text").cast("string")
    spans = _build_scanner(select_id_and_text(docs), false_discovery_rate, min_length)(
        F.coalesce(text, F.lit(""))
    )
    redacted = _evaluate_once(
        spans,
        lambda detected: F.when(
            F.size(detected) > 0, _mask_spans(text, detected, mask)
        ).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def randomness_log_p_value(token: Column) -> Column:
    """Return the combined log p-value of the randomness tests for a candidate, or null if it matches no encoding.

    The three tests are combined with the Bonferroni correction, which is valid even though they are correlated.
    """
    alphabet_cases = [
        (token.rlike(f"^[{re.escape(alphabet)}]+$"), alphabet)
        for alphabet in _ALPHABETS
    ]
    alphabet = reduce(
        lambda acc, case: acc.when(*case),
        alphabet_cases,
        F.when(token.rlike(_PLAIN_TOKEN_PATTERN), None),
    )

    def run_tests(alphabet_chars: Column) -> Column:
        size = F.length(alphabet_chars)
        values = F.transform(
            F.split(token, ""), lambda char: F.instr(alphabet_chars, char) - 1
        )
        tests = (_uniformity_z_score, _runs_z_score, _serial_correlation_z_score)
        max_abs_z = _evaluate_once(
            values,
            lambda symbols: F.greatest(*[F.abs(test(symbols, size)) for test in tests]),
        )
        return F.when(
            alphabet_chars.isNotNull(),
            F.least(
                _evaluate_once(max_abs_z, _two_sided_log_p_value)
                + math.log(len(tests)),
                F.lit(0.0),
            ),
        )

    return _evaluate_once(alphabet, run_tests)


def _uniformity_z_score(symbols: Column, size: Column) -> Column:
    """Return Pearson's chi-squared statistic over the alphabet as a z-score, using the Wilson-Hilferty transform.

    Counts that are more uniform than expected by chance score 0, since handwritten keys tend to look like that.
    """
    counts = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda value: F.size(symbols) - _count_not_equal(symbols, value),
    )
    statistic = _array_sum(
        F.transform(counts, lambda count: F.pow(count, 2))
    ) * size / F.size(symbols) - F.size(symbols)
    variance = 2 / (9 * (size - 1))
    return F.greatest(
        (F.cbrt(statistic / (size - 1)) - 1 + variance) / F.sqrt(variance), F.lit(0.0)
    )


def _runs_z_score(symbols: Column, size: Column) -> Column:
    """Return the z-score of a runs test over the lower and upper halves of the alphabet."""
    return _standardized_neighbor_sum(
        symbols,
        lambda left, right: F.when(
            (left * 2 < size) == (right * 2 < size), -1
        ).otherwise(1),
    )


def _serial_correlation_z_score(symbols: Column, size: Column) -> Column:
    """Return the z-score of the symbols' lag-1 autocorrelation."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    return _standardized_neighbor_sum(
        symbols, lambda left, right: (left - mean) * (right - mean) / variance
    )


def _standardized_neighbor_sum(
    symbols: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the standardized sum of ``term_fn`` over adjacent symbols. Each term must have mean 0 and variance 1."""
    num_pairs = F.size(symbols) - 1
    return _array_sum(
        F.zip_with(
            F.slice(symbols, 1, num_pairs), F.slice(symbols, 2, num_pairs), term_fn
        )
    ) / F.sqrt(num_pairs)


def _two_sided_log_p_value(deviate: Column) -> Column:
    """Return the log of a tight upper bound on a z-score's two-sided p-value (Abramowitz and Stegun, 7.1.13)."""
    x = deviate / math.sqrt(2)
    return (
        math.log(2 / math.sqrt(math.pi))
        - x * x
        - F.log(x + F.sqrt(x * x + 4 / math.pi))
    )


def _build_scanner(
    docs: DataFrame,
    false_discovery_rate: float,
    min_length: int,
    whole_matches: bool = False,
) -> Callable[[Column], Column]:
    """Calibrate the cutoffs on a corpus and return a function that maps a text column to its secret spans."""
    if not 0 < false_discovery_rate < 1 or min_length < 2:
        raise ValueError(
            f"the rate must be in (0, 1) and the length above 1, not {false_discovery_rate}, {min_length}"
        )
    candidate_pattern = f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}"
    cutoffs = _compute_fdr_cutoffs(docs, candidate_pattern, false_discovery_rate)
    cutoff_by_bucket = F.lit([cutoffs.get(bucket, _MAX_STEP) for bucket in range(64)])

    def is_random(match: Column) -> Column:
        return _p_value_step(match["value"]) < F.get(
            cutoff_by_bucket, _length_bucket(match["value"])
        )

    def find_spans(text: Column) -> Column:
        pattern_extents = F.array(
            *[
                _find_pattern_extents(text, *rule, whole_matches)
                for rule in PATTERNS.values()
            ]
        )
        random_matches = F.filter(_find_matches(text, candidate_pattern), is_random)
        random_extents = F.transform(
            random_matches, lambda match: _pack_extent(match["value"], match)
        )
        extents_by_kind = _evaluate_once(
            pattern_extents,
            lambda extents: F.array_append(
                extents, F.array_except(random_extents, F.flatten(extents))
            ),
        )
        spans_by_kind = F.transform(
            extents_by_kind,
            lambda extents, kind_index: F.transform(
                extents, lambda extent: _extent_to_span(extent, kind_index)
            ),
        )
        return F.transform(F.sort_array(F.flatten(spans_by_kind)), _named)

    return find_spans


def _compute_fdr_cutoffs(
    docs: DataFrame, candidate_pattern: str, false_discovery_rate: float
) -> dict[int, int]:
    """Return the step of the largest p-value Benjamini-Hochberg rejects per length bucket. Collects at most 64 rows."""
    tokens = docs.select(
        F.explode_outer(
            F.regexp_extract_all("text", F.lit(candidate_pattern), 0)
        ).alias("token")
    )
    token = F.col("token")
    tested = tokens.distinct().select(
        _length_bucket(token).alias("length_class"), _p_value_step(token).alias("step")
    )
    histogram = tested.groupBy("length_class", "step").agg(
        F.count("step").alias("tokens")
    )
    bucket_window = Window.partitionBy("length_class")
    cumulative_fraction = F.try_divide(
        F.sum("tokens").over(bucket_window.orderBy(F.desc("step"))),
        F.sum("tokens").over(bucket_window),
    )
    rejected = histogram.withColumn("share", cumulative_fraction).filter(
        F.exp(-F.col("step") / _STEPS_PER_LOG_UNIT)
        <= false_discovery_rate * F.col("share")
    )
    return dict(rejected.groupBy("length_class").agg(F.min("step")).collect())


def _length_bucket(token: Column) -> Column:
    """Bucket a token by length, with two buckets per doubling."""
    return F.floor(2 * F.log2(F.length(token))).cast("int")


def _p_value_step(token: Column) -> Column:
    """Quantize a candidate's p-value. A higher step means a smaller p-value."""
    raw_step = F.floor(-randomness_log_p_value(token) * _STEPS_PER_LOG_UNIT)
    return _evaluate_once(
        raw_step, lambda step: F.when(step > _MAX_STEP, _MAX_STEP).otherwise(step)
    )


def _find_pattern_extents(
    text: Column, pattern: str, group: int, min_length: int, whole_matches: bool
) -> Column:
    def to_extent(match: Column) -> Column:
        secret = F.regexp_extract(match["value"], pattern, group)
        return F.when(
            F.length(secret) >= min_length,
            _pack_extent(match["value"] if whole_matches else secret, match),
        )

    return F.array_compact(F.transform(_find_matches(text, pattern), to_extent))


def _pack_extent(secret: Column, match: Column) -> Column:
    """Pack a secret's start and end into the high and low 32 bits of a long. The secret must end the match."""
    return F.shiftleft(match["end"] - F.length(secret), 32) + match["end"]


def _extent_to_span(extent: Column, kind_index: Column) -> Column:
    return F.struct(
        F.shiftright(extent, 32).alias("start"),
        kind_index.alias("kind"),
        (extent % (1 << 32)).alias("end"),
    )


def _named(span: Column) -> Column:
    kind = F.get(F.lit(SECRET_KINDS), span["kind"])
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and ``end`` offset, derived from the lengths of the matches and preceding gaps."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(
            F.when(F.size(values) > 0, F.split(text, pattern)).otherwise(values),
            1,
            F.size(values),
        )
        segment_lengths = F.zip_with(
            gaps,
            values,
            lambda gap, value: (F.length(gap) + F.length(value)).cast("long"),
        )
        ends = _evaluate_once(segment_lengths, _prefix_sums)
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each covered range with ``mask``. Text between the n-th sorted end and the next start, if any, is kept."""
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(text).cast("long")),
        lambda start, end: F.struct(
            start.cast("int").alias("start"), (end - start).cast("int").alias("length")
        ),
    )
    gaps = F.filter(
        gaps,
        lambda gap, index: (gap["length"] > 0)
        | (index == 0)
        | (index == F.size(spans)),
    )

    def extract_gaps(chars: Column) -> Column:
        return F.transform(
            gaps,
            lambda gap: F.array_join(
                F.slice(chars, gap["start"] + 1, gap["length"]), ""
            ),
        )

    return F.array_join(_evaluate_once(F.split(text, ""), extract_gaps), mask)


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums in O(n log n) by stride doubling. Appending to an array would be O(n^2)."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
        values,
        add_shifted,
    )


def _count_not_equal(values: Column, value: Column) -> Column:
    return F.size(F.array_remove(values, value))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to ``value``, evaluating ``value`` only once however often ``fn`` references it."""
    return F.transform(F.array(value), lambda bound_value: fn(bound_value))[0]
