"""Jobs over a text file read as one row per line: lines, tokens, word counts and
running word counts. Tokens split at every single white-space character; words are
compared exactly (case kept, no Unicode normalisation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import aggregates
from tidemark.operators.scan import prefix_aggregate
from tidemark.sources.tables import read_table


def text_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """The file's lines, exactly as stored (empty and blank lines included)."""
    return read_table(spark, root, "text_lines").select("value")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.tokenize(read_table(spark, root, "text_lines")).select("seq", "position", "word")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.word_count(tokenize(spark, root))


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """At each token, the occurrences of its word so far in (line, position) order. The
    count is a prefix sum split into line ranges, so a very common word is counted by
    many tasks at once rather than one."""
    tokens = tokenize(spark, root).withColumn("_one", F.lit(1).cast("bigint"))
    out = prefix_aggregate(tokens, "_one", "sum", ["seq", "position"], "count", keys=["word"], inclusive=True)
    return out.select("seq", "position", "word", "count")


# --- reference SQL (DuckDB) -------------------------------------------------------

TOKENS_SQL = r"""
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY i) - 1 AS INTEGER) AS position, word FROM (
  SELECT seq, unnest(regexp_split_to_array(value, '[ \t\n\r\f\x0B]')) AS word,
         unnest(range(len(regexp_split_to_array(value, '[ \t\n\r\f\x0B]')))) AS i
  FROM text_lines)
WHERE word <> ''
"""

TEXT_FILE_LINES_SQL = "SELECT value FROM text_lines"
TOKENIZE_SQL = TOKENS_SQL
WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"
RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, position, word,
  count(*) OVER (PARTITION BY word ORDER BY seq, position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({TOKENS_SQL})
"""
