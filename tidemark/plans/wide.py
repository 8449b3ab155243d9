"""Jobs over a wide-column table exported as cells: typed scan and nested aggregate.

Read cells: ``fam1:col1`` (raw bytes), ``fam1:col2`` (4-byte big-endian INT) and
``fam2:col1`` (UTF-8 text, kept exactly); the newest version of each cell counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import aggregates
from tidemark.sources.tables import read_table
from tidemark.sources.wide import big_endian_int, raw_bytes, utf8_text, wide_column_scan as scan_cells

SPEC = {"fam1": {"col1": raw_bytes, "col2": big_endian_int}, "fam2": {"col1": utf8_text}}


def wide_column_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_cells(read_table(spark, root, "wide_cells"), SPEC)


def nested_group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of ``fam1.col2`` per exact ``fam2.col1`` text (null is a group)."""
    return aggregates.nested_group_sum(wide_column_scan(spark, root), "fam2.col1", "fam1.col2", "region", "total")


# --- reference SQL (DuckDB) -------------------------------------------------------

_CELLS_SQL = """
WITH c AS (
  SELECT row_key, family, qualifier, max({'version': version, 'value': value}) AS n
  FROM wide_cells
  WHERE (family = 'fam1' AND qualifier IN ('col1', 'col2')) OR (family = 'fam2' AND qualifier = 'col1')
  GROUP BY 1, 2, 3
), p AS (
  SELECT row_key,
    max(n.value) FILTER (WHERE family = 'fam1' AND qualifier = 'col1') AS f1c1,
    max(n.value) FILTER (WHERE family = 'fam1' AND qualifier = 'col2') AS f1c2,
    max(n.value) FILTER (WHERE family = 'fam2' AND qualifier = 'col1') AS f2c1,
    count(*) FILTER (WHERE family = 'fam1') AS f1n,
    count(*) FILTER (WHERE family = 'fam2') AS f2n
  FROM c GROUP BY row_key
)
"""

WIDE_COLUMN_SCAN_SQL = _CELLS_SQL + """
SELECT row_key,
  CASE WHEN f1n > 0 THEN {'col1': f1c1, 'col2': CASE WHEN octet_length(f1c2) = 4 THEN
       CAST(CASE WHEN ('0x' || hex(f1c2))::BIGINT >= 2147483648 THEN ('0x' || hex(f1c2))::BIGINT - 4294967296
                 ELSE ('0x' || hex(f1c2))::BIGINT END AS INTEGER) END} END AS fam1,
  CASE WHEN f2n > 0 THEN {'col1': decode(f2c1)} END AS fam2
FROM p
"""

NESTED_GROUP_SUM_SQL = f"""
SELECT fam2.col1 AS region, CAST(sum(fam1.col2) AS BIGINT) AS total FROM ({WIDE_COLUMN_SCAN_SQL}) GROUP BY 1
"""
