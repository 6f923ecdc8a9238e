"""Bit-pack small integers and booleans into a single column to reduce shuffle size.

Every non-constant column adds several bytes per shuffled row even after compression, however small its values are.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from pairloom.plans.groups import GroupTransform, Groups

_PACKED_COLUMN = "_packed"


def pack_columns(
    df: DataFrame, transform: GroupTransform, bit_widths: Mapping[str, int]
) -> tuple[DataFrame, GroupTransform]:
    """Return a bit-packed DataFrame and a wrapper that unpacks it before applying ``transform``.

    ``bit_widths`` allocates up to 64 bits in total to integer and boolean columns. A value that does not fit
    its bit field stays in the original column, which is otherwise null.
    """
    packable_types = {
        name: dtype
        for name, dtype in df.dtypes
        if name in bit_widths and dtype in ("boolean", "int", "bigint")
    }
    if not packable_types:
        return df, transform
    pack_exprs = []
    overflow_exprs = []
    unpack_exprs = {}
    for name, shift, mask in _iter_bit_fields(
        {name: bit_widths[name] for name in packable_types}
    ):
        fits_expr = f"bigint({name}) >= 0 AND bigint({name}) < {mask}"
        field_expr = f"(shiftright({_PACKED_COLUMN}, {shift}) & {mask})"
        pack_exprs.append(
            f"shiftleft(IF({fits_expr}, bigint({name}) + 1, 0L), {shift})"
        )
        overflow_exprs.append(f"IF({fits_expr}, NULL, {name}) AS {name}")
        unpack_exprs[name] = (
            f"IF({field_expr} = 0, {name}, CAST({field_expr} - 1 AS {packable_types[name]})) AS {name}"
        )
    quoted_cols = {name: "`" + name.replace("`", "``") + "`" for name in df.columns}
    passthrough_cols = [
        quoted_cols[name] for name in df.columns if name not in packable_types
    ]

    def unpack_and_transform(packed_df: DataFrame, groups: Groups) -> DataFrame:
        extra_keys = [key for key in groups.keys if key not in quoted_cols]
        return transform(
            packed_df.selectExpr(*(quoted_cols | unpack_exprs).values(), *extra_keys),
            groups,
        )

    return (
        df.selectExpr(
            *passthrough_cols,
            f"{' | '.join(pack_exprs)} AS {_PACKED_COLUMN}",
            *overflow_exprs,
        ),
        unpack_and_transform,
    )


def _iter_bit_fields(bit_widths: Mapping[str, int]) -> Iterator[tuple[str, int, int]]:
    """Yield each column's name, bit offset and mask."""
    if sum(bit_widths.values()) > 64:
        raise ValueError(f"a column holds 64 bits, not {sum(bit_widths.values())}")
    shift = 0
    for name, width in bit_widths.items():
        yield name, shift, (1 << width) - 1
        shift += width
