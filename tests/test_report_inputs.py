"""What the dashboard jobs show and need."""

import pytest
from pyspark.sql import functions as F

from wordlake.functions.columns import eastern_time_label
from wordlake.plans.loads import MissingMartError, dashboard_reports


def test_new_york_caption_in_a_session_that_changes_its_clocks(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        seconds = [(1711866600,), (1710947000,), (1704085200,), (None,)]
        labels = spark.createDataFrame(seconds, "s long").select(eastern_time_label(F.timestamp_seconds("s"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in labels] == ["2024-03-31 02:30 AM EDT", "2024-03-20 11:03 AM EDT", "2024-01-01 12:00 AM EST", None]


def test_reports_name_the_missing_mart(spark, tmp_path):
    with pytest.raises(MissingMartError, match="user_learning_language"):
        dashboard_reports(spark, str(tmp_path), str(tmp_path))
