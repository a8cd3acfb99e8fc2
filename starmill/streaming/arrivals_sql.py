"""DuckDB reference queries for the final results of the streaming ingestion jobs."""

from starmill.plans.ingestion_sql import PARSED_RATINGS
from starmill.plans.inputs_sql import EVENTS

STREAM_FILE_INGEST = f"""
WITH {PARSED_RATINGS}
SELECT file_name, count(*) FILTER (accepted) AS n_accepted,
    count(*) FILTER (NOT accepted AND NOT skipped) AS n_rejected,
    count(*) FILTER (skipped) AS n_skipped,
    avg(rating) AS avg_rating, max(rated_at) AS last_rated_at
FROM parsed GROUP BY file_name
"""

STREAM_LATEST_RATINGS = f"""
WITH {EVENTS}
SELECT user_id, movie_id, rating, rated_at, event_id,
    count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM events
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC, event_id) = 1
"""
