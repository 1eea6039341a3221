"""Test that Python-based operators preserve passthrough columns of any type, in any time zone."""

import pytest

from bandcast.llm.archives.index import merge_capture_index
from bandcast.llm.repeats.removal import remove_repeats

COLUMNS = (
    "id AS doc_id",
    "id AS page_id",
    "'a.test' AS url",
    "timestamp_seconds(id) AS fetched_at",
    "array(timestamp_seconds(id)) AS times",
    "map('when', timestamp_seconds(id)) AS notes",
    "named_struct('price', 1.50BD, 'day', DATE '2024-05-09') AS nested",
    "NULL AS nothing",
)


@pytest.mark.parametrize("operator", [merge_capture_index, remove_repeats])
def test_preserves_passthrough_columns(spark, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    df = session.range(3).selectExpr(*COLUMNS)
    result_df = operator(df.selectExpr("*", "'some text' AS text")).select(*df.columns)
    assert result_df.orderBy("doc_id").collect() == df.collect()
