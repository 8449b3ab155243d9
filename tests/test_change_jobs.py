import pytest

from tidemark.plans import cdc, text, wide
from tests.oracle import assert_same, duck, rows_of

CASES = [
    ("text_file_lines", text.text_file_lines, text.TEXT_FILE_LINES_SQL),
    ("tokenize", text.tokenize, text.TOKENIZE_SQL),
    ("word_count", text.word_count, text.WORD_COUNT_SQL),
    ("running_word_count", text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    ("cdc_table_changelog", cdc.cdc_table_changelog, cdc.CDC_TABLE_CHANGELOG_SQL),
    ("cdc_row_history", cdc.cdc_row_history, cdc.CDC_ROW_HISTORY_SQL),
    ("cdc_database_feed", cdc.cdc_database_feed, cdc.CDC_DATABASE_FEED_SQL),
    ("change_json_sink", cdc.change_json_sink, cdc.CHANGE_JSON_SINK_SQL),
    ("wide_column_upsert", cdc.wide_column_upsert, cdc.WIDE_COLUMN_UPSERT_SQL),
    ("cdc_fanout", cdc.cdc_fanout, cdc.CDC_FANOUT_SQL),
    ("wide_column_scan", wide.wide_column_scan, wide.WIDE_COLUMN_SCAN_SQL),
    ("nested_group_sum", wide.nested_group_sum, wide.NESTED_GROUP_SUM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    assert_same(rows_of(job(spark, root)), duck(root, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, name, job, sql):
    assert_same(rows_of(job(spark, odd_root)), duck(odd_root, sql))
