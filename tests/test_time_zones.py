"""Jobs that name days and hours give UTC ones whatever the session time zone."""

import pytest

from tidemark.plans import access, calls, logins, reports, shop
from tests.oracle import assert_same, duck, rows_of

CASES = [
    ("hourly_shop_ranking", shop.hourly_shop_ranking, shop.HOURLY_SHOP_RANKING_SQL),
    ("daily_key_count", logins.daily_key_count, logins.DAILY_KEY_COUNT_SQL),
    ("station_daily_calls", calls.station_daily_calls, calls.STATION_DAILY_CALLS_SQL),
    ("daily_url_requests", access.daily_url_requests, access.DAILY_URL_REQUESTS_SQL),
    ("window_report", reports.window_report, reports.WINDOW_REPORT_SQL),
]


@pytest.fixture()
def tokyo_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_days_and_hours_are_utc(tokyo_session, root, name, job, sql):
    assert_same(rows_of(job(tokyo_session, root)), duck(root, sql))
