"""Common table expressions shared by several DuckDB queries."""

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"

WEEKDAY = "list_position(['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'], split_part(slot, '-', 1)) - 1"

RATINGS = f"""
ratings AS (
    SELECT user_id, business_id, avg(stars) AS stars
    FROM train_ratings WHERE {HAS_IDS} AND isfinite(stars) GROUP BY ALL
)"""

TARGETS = f"""
targets AS (
    SELECT user_id, business_id, avg(stars) FILTER (isfinite(stars)) AS stars
    FROM target_pairs WHERE {HAS_IDS} GROUP BY ALL
),
labelled AS (SELECT * FROM target_pairs WHERE {HAS_IDS} AND isfinite(stars))"""

BUSINESS_AVERAGES = """
business_averages AS (SELECT business_id, stars AS mu FROM businesses WHERE isfinite(stars))"""

USER_AVERAGES = """
user_averages AS (
    SELECT user_id, average_stars AS nu FROM user_profiles WHERE isfinite(average_stars)
)"""

JOIN_AVERAGES = "LEFT JOIN user_averages USING (user_id) LEFT JOIN business_averages USING (business_id)"
BUSINESS_AVERAGE = "coalesce(mu, (SELECT avg(mu) FROM business_averages))"
USER_AVERAGE = "coalesce(nu, (SELECT avg(nu) FROM user_averages))"
BASELINE = f"({USER_AVERAGE} + {BUSINESS_AVERAGE}) / 2"

VISITS = f"""
slot_entries AS (
    SELECT business_id, unnest(map_keys(slots)) AS slot, unnest(map_values(slots)) AS visits
    FROM checkins
),
weekday_totals AS (
    SELECT business_id, {WEEKDAY} AS weekday, sum(visits)::BIGINT AS total
    FROM slot_entries
    WHERE business_id IS NOT NULL AND visits IS NOT NULL AND weekday IS NOT NULL
    GROUP BY ALL
),
peaks AS (
    SELECT business_id, weekday AS peak_weekday, total AS peak_total
    FROM weekday_totals
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY total DESC, weekday) = 1
)"""

LATEST_EVENTS = f"""
latest_events AS (
    SELECT * FROM rating_feed
    WHERE {HAS_IDS} AND isfinite(stars) AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY rated_at DESC, event_id DESC) = 1
)"""
