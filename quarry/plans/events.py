"""User-event reports (``events``: event_id, ts, user_id, event_type, value, props)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.operators.aggregates import frequency_map
from quarry.sources.tables import load_table


def user_event_type_map(events: DataFrame) -> DataFrame:
    """Per user, a map from non-null event type to its event count (empty if none)."""
    return frequency_map(events, ["user_id"], "event_type", "type_counts")


def user_event_type_map_job(spark, data_dir):
    return user_event_type_map(load_table(spark, data_dir, "events"))


USER_EVENT_TYPE_MAP_SQL = """
WITH c AS (SELECT user_id, event_type, count(*) AS n FROM events GROUP BY ALL)
SELECT user_id,
       coalesce(map_from_entries(list(struct_pack(k := event_type, v := CAST(n AS BIGINT)) ORDER BY event_type)
                                 FILTER (WHERE event_type IS NOT NULL)), CAST(MAP {} AS MAP(VARCHAR, BIGINT))) AS type_counts
FROM c GROUP BY user_id
"""
