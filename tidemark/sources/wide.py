"""Wide-column tables read as typed nested columns.

Cells are pivoted to one row per row key with conditional aggregates (no Python): each
chosen cell takes its newest version, and each family becomes a struct of its chosen
qualifiers, decoded by the caller's column decoders.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, functions as F

Decoder = Callable[[Column], Column]


def big_endian_int(value: Column) -> Column:
    """A 4-byte big-endian signed integer; any other length gives null."""
    unsigned = F.conv(F.hex(value), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.length(value) == 4, signed).cast("int")


def utf8_text(value: Column) -> Column:
    return F.decode(value, "UTF-8")


def raw_bytes(value: Column) -> Column:
    return value


def wide_column_scan(cells: DataFrame, spec: Mapping[str, Mapping[str, Decoder]]) -> DataFrame:
    """Rows of a wide-column table: ``row_key`` and one struct per family in ``spec``
    (``{family: {qualifier: decoder}}``), newest version per cell (ties by larger value).
    A missing cell is a null field; a family none of whose chosen cells exist is null.
    Only row keys with at least one chosen cell appear."""
    wanted = None
    for fam, quals in spec.items():
        cond = (F.col("family") == fam) & F.col("qualifier").isin(list(quals))
        wanted = cond if wanted is None else (wanted | cond)
    chosen = cells.where(wanted)
    aggs = []
    for fam, quals in spec.items():
        for q in quals:
            is_cell = (F.col("family") == fam) & (F.col("qualifier") == q)
            aggs.append(F.max(F.when(is_cell, F.struct("version", "value"))).alias(f"{fam}__{q}"))
    pivoted = chosen.groupBy("row_key").agg(*aggs)
    families = []
    for fam, quals in spec.items():
        present = None
        for q in quals:
            p = F.col(f"{fam}__{q}").isNotNull()
            present = p if present is None else (present | p)
        fields = [decode(F.col(f"{fam}__{q}.value")).alias(q) for q, decode in quals.items()]
        families.append(F.when(present, F.struct(*fields)).alias(fam))
    return pivoted.select("row_key", *families)
