"""Text reports per window, built from already-ranked rows.

A report gathers only the ranked rows of one window (at most n of them), sorts them by
rank and joins their formatted lines; nothing else of the window is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def ranking_report(ranked: DataFrame, group: Sequence[str], rank: str, line: Column,
                   header: Column, sep: str = "\n") -> DataFrame:
    """One text per group: ``header`` then one ``line`` per ranked row, in rank order."""
    rows = ranked.select(*group, F.struct(F.col(rank).alias("r"), line.alias("l")).alias("_x"))
    out = rows.groupBy(*group).agg(F.sort_array(F.collect_list("_x")).alias("_xs"))
    lines = F.transform("_xs", lambda x: x["l"])
    return out.select(*group, F.concat_ws(sep, header, F.array_join(lines, sep)).alias("report"))
