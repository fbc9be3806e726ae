"""DuckDB SQL batch queries that reproduce the final results of the ``streams`` queries."""

from starcast.queries.common_sql import (
    BASELINE,
    BUSINESS_AVERAGES,
    HAS_IDS,
    JOIN_AVERAGES,
    LATEST_EVENTS,
    USER_AVERAGES,
    VISITS,
)
from starcast.queries.deliveries_sql import RATING_LINES
from starcast.queries.neighbourhoods_sql import ITEM_CF_PREDICTIONS

FILE_INGEST_STATS = f"""
WITH {RATING_LINES}
SELECT file_name, count(*) AS line_count, count(*) FILTER (status = 'header') AS header_lines,
       count(*) FILTER (status = 'accepted') AS accepted_lines,
       count(*) FILTER (status = 'rejected') AS rejected_lines,
       avg(stars) FILTER (status = 'accepted') AS mean_stars
FROM judged_lines GROUP BY ALL"""

REQUESTED_PREDICTIONS = f"""
SELECT user_id, business_id, prediction, path, count(*) AS requests
FROM ({ITEM_CF_PREDICTIONS}) JOIN target_pairs USING (user_id, business_id) GROUP BY ALL"""

PEAKS_AND_TOTALS = f"""
WITH {VISITS}
SELECT peaks.*, sum(total)::BIGINT AS total
FROM peaks JOIN weekday_totals USING (business_id) GROUP BY ALL"""

LIVE_BUSINESS_AVERAGES = f"""
WITH {LATEST_EVENTS}
SELECT business_id, count(*) AS rating_count, avg(stars) AS mean_stars
FROM latest_events GROUP BY ALL"""

INCREASED_CO_RATER_COUNTS = f"""
WITH rated AS (
    SELECT user_id, business_id, bool_or(trained) AS trained
    FROM (SELECT user_id, business_id, stars, true AS trained FROM train_ratings
          UNION ALL SELECT user_id, business_id, stars, false FROM rating_feed)
    WHERE {HAS_IDS} AND isfinite(stars) GROUP BY ALL
)
SELECT a.business_id AS business_a, b.business_id AS business_b,
       count(*) FILTER (a.trained AND b.trained) AS previous_co_raters, count(*) AS co_raters
FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY ALL HAVING co_raters >= 3 AND co_raters > previous_co_raters"""

DAILY_ERROR = f"""
WITH {BUSINESS_AVERAGES}, {USER_AVERAGES},
errors AS (
    SELECT rated_at::DATE AS rated_on, abs({BASELINE} - stars) AS error
    FROM (SELECT DISTINCT * FROM rating_feed) {JOIN_AVERAGES}
    WHERE {HAS_IDS} AND isfinite(stars) AND rated_at IS NOT NULL
)
SELECT rated_on, count(*) AS n, sqrt(avg(error ^ 2)) AS rmse,
       count(*) FILTER (round(error, 9) <= 1) AS within_one_star
FROM errors GROUP BY ALL"""
