"""Recall models on the small tables and on rows with a known half-life."""

import pytest
from wordlake.plans.reports import accuracy_violin_rows, practice_trend_labels, share_report_labels
from wordlake.plans.uploads import late_trace_report


def test_labels_and_mirrored_density(spark, tiny):
    violin = accuracy_violin_rows(spark, tiny).persist()
    assert violin.where("kind = 'curve' AND (density < 0 OR density + negative_density <> 0)").count() == 0
    assert violin.where("kind = 'summary' AND (median_acc IS NULL OR density <> 0)").count() == 0
    violin.unpersist()
    for r in share_report_labels(spark, tiny).collect():
        assert r["users_label"] == f"{r['users']:,}" and r["language_label"] == (r["learning_language"] or "(unknown)")
        assert float(r["percent_label"].rstrip("%")) == pytest.approx(100 * r["percent_of_total"], abs=0.06)
    for r in practice_trend_labels(spark, tiny).where("event_dt IS NOT NULL").collect():
        assert r["date_label"] == r["event_dt"].strftime("%m/%d/%y") and str(r["event_midnight"]) == f"{r['event_dt']} 00:00:00"
        assert r["rate_label"] == f"{r['practices_per_user']:.2f}"


def test_late_records_are_counted_per_delivery(spark, tiny):
    rows = late_trace_report(spark, tiny).collect()
    assert rows and all(0 <= r["late_records"] <= r["timed_records"] <= r["valid_records"] for r in rows)
    assert sum(r["late_records"] for r in rows) > 0
