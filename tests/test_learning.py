"""Growth, learning curves and gaps against reference SQL, and their laws on small rows."""

import pytest

from tests.helpers import duck, same_rows
from wordlake.operators.learning import accuracy_by_part_of_speech, growth_accounting
from wordlake.plans import learning
from wordlake.plans import oracle_sql as sql


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["growth_accounting", "learning_curve", "missing_practice_audit", "hourly_activity_by_interface",
                                  "accuracy_by_part_of_speech", "redelivery_diff"])
def test_against_reference_sql(spark, data_root, tables, name):
    folder = f"{data_root}/{tables}"
    same_rows(getattr(learning, name)(spark, folder), duck(folder), getattr(sql, f"{name.upper()}_SQL"))


def test_growth_over_a_gap(spark):
    day = 86400
    raw = spark.createDataFrame([("a", 0), ("a", day), ("b", day), ("a", 4 * day), ("a", 4 * day + 1), (None, 9 * day), ("c", None)], "user_id string, timestamp long")
    rows = {str(r["event_dt"])[-2:]: tuple(r)[1:] for r in growth_accounting(raw).collect()}
    assert rows == {"01": (1, 1, 0, 0, 0), "02": (2, 1, 1, 0, 0), "03": (0, 0, 0, 0, 2), "04": (0, 0, 0, 0, 0), "05": (1, 0, 0, 1, 0)}
    assert growth_accounting(raw.where("false")).count() == 0


def test_part_of_speech_of_odd_tags(spark):
    tags = {"a<x>/b<n><sg>": "n", "a/b+c<vblex>": "vblex", "a/b": None, "a<n>": None, "a/b<n": None, "a/b<>": "", None: None, "q\n/r\n<adj>": "adj"}
    raw = spark.createDataFrame([(str(k), t, "w", 1, 1) for k, t in enumerate(tags)], "learning_language string, lexeme_string string, lexeme_id string, session_seen long, session_correct long")
    assert [r["part_of_speech"] for r in accuracy_by_part_of_speech(raw).orderBy("learning_language").collect()] == list(tags.values())
