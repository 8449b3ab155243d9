import pytest

from tidemark.plans import sensors
from tests.oracle import assert_same, duck, rows_of

CASES = [
    ("parse_sensor_readings", sensors.parse_sensor_readings, sensors.PARSE_SENSOR_READINGS_SQL),
    ("sensor_csv_scan", sensors.sensor_csv_scan, sensors.SENSOR_CSV_SCAN_SQL),
    ("group_sum", sensors.group_sum, sensors.GROUP_SUM_SQL),
    ("route_by_threshold", sensors.route_by_threshold, sensors.ROUTE_BY_THRESHOLD_SQL),
    ("co_map_merge", sensors.co_map_merge, sensors.CO_MAP_MERGE_SQL),
    ("union_all", sensors.union_all, sensors.UNION_ALL_SQL),
    ("moving_count_avg", sensors.moving_count_avg, sensors.MOVING_COUNT_AVG_SQL),
    ("retract_changelog", sensors.retract_changelog, sensors.RETRACT_CHANGELOG_SQL),
    ("running_min_by", sensors.running_min_by, sensors.RUNNING_MIN_BY_SQL),
    ("running_max_latest", sensors.running_max_latest, sensors.RUNNING_MAX_LATEST_SQL),
    ("value_jump_alert", sensors.value_jump_alert, sensors.VALUE_JUMP_ALERT_SQL),
    ("tumbling_min", sensors.tumbling_min, sensors.TUMBLING_MIN_SQL),
    ("late_rows", sensors.late_rows, sensors.LATE_ROWS_SQL),
    ("allowed_lateness", sensors.allowed_lateness, sensors.ALLOWED_LATENESS_SQL),
    ("session_window", sensors.session_window, sensors.SESSION_WINDOW_SQL),
    ("count_window", sensors.count_window, sensors.COUNT_WINDOW_SQL),
    ("window_keep_last", sensors.window_keep_last, sensors.WINDOW_KEEP_LAST_SQL),
    ("early_window_results", sensors.early_window_results, sensors.EARLY_WINDOW_RESULTS_SQL),
    ("csv_sink", sensors.csv_sink, sensors.CSV_SINK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    assert_same(rows_of(job(spark, root)), duck(root, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, name, job, sql):
    assert_same(rows_of(job(spark, odd_root)), duck(odd_root, sql))
