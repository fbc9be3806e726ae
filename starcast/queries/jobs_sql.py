"""DuckDB reference SQL for the ``jobs`` queries, excluding the boosted model's output."""

from starcast.queries.common_sql import HAS_IDS, RATINGS
from starcast.queries.deliveries_sql import TABLES_AFTER_DELIVERIES
from starcast.queries.evaluation_sql import MEAN_SCORES
from starcast.queries.features_sql import MATRIX
from starcast.queries.neighbourhoods_sql import ITEM_CF_PREDICTIONS

FEATURE_MATRIX = f"WITH {MATRIX} SELECT * FROM matrix"

BLENDED_SCORES = f"""
WITH {MEAN_SCORES} SELECT *, 0.05 * item_score + 0.95 * model_score AS prediction FROM paired"""

FEATURES_AND_NEIGHBOURS_AFTER_DELIVERIES = f"""
WITH {TABLES_AFTER_DELIVERIES}
SELECT user_id, business_id, features, prediction AS cf_prediction
FROM ({FEATURE_MATRIX}) JOIN ({ITEM_CF_PREDICTIONS}) USING (user_id, business_id)
WHERE dataset = 'target'"""

MONTHLY_CONSTANT_ERROR = f"""
WITH {RATINGS},
events AS (
    SELECT DISTINCT *, date_trunc('month', rated_at)::DATE AS month
    FROM rating_feed WHERE {HAS_IDS} AND isfinite(stars) AND rated_at IS NOT NULL
),
known AS (
    SELECT month_start, stars
    FROM (SELECT DISTINCT month AS month_start FROM events),
         (FROM events UNION ALL BY NAME FROM ratings)
    WHERE event_id IS NULL OR greatest(rated_at, arrived_at) < month_start
    QUALIFY row_number() OVER (
        PARTITION BY month_start, user_id, business_id ORDER BY rated_at DESC, event_id DESC) = 1
)
SELECT month_start, training_pairs, count(*) AS n, sqrt(avg((stars - mean) ^ 2)) AS constant_rmse
FROM (SELECT month_start, count(*) AS training_pairs, avg(stars) AS mean FROM known GROUP BY ALL)
JOIN events ON month = month_start GROUP BY ALL"""
