"""DuckDB reference SQL for the ``deliveries`` queries."""

from starcast.queries.common_sql import LATEST_EVENTS, RATINGS, VISITS, WEEKDAY
from starcast.queries.neighbourhoods_sql import (
    ITEM_CF_PREDICTIONS,
    ITEM_SIMILARITY,
    PREDICTIONS,
    SIMILARITIES,
)

RATING_LINES = r"""
split_lines AS (
    SELECT *, split_part(line_text, ',', 1) AS user_id,
           split_part(line_text, ',', 2) AS business_id,
           trim(split_part(line_text, ',', 3)) AS number, try_cast(number AS DOUBLE) AS stars
    FROM rating_lines
),
judged_lines AS (
    SELECT *, CASE
        WHEN line_text = first(line_text) OVER (PARTITION BY file_name ORDER BY line_no)
            THEN 'header'
        WHEN user_id != '' AND business_id != '' AND isfinite(stars)
             AND regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN 'accepted'
        ELSE 'rejected' END AS status
    FROM split_lines
)"""

_RECORD = "CASE WHEN json_valid(line_text) THEN line_text::JSON END AS record"

_BUSINESS_RECORDS = f"""
business_records AS (
    SELECT file_name, line_no, record ->> 'business_id' AS business_id,
           try_cast(record ->> 'stars' AS DOUBLE) AS stars,
           try_cast(record ->> 'review_count' AS BIGINT) AS review_count,
           try_cast(record ->> 'is_open' AS INT) AS is_open,
           (SELECT coalesce(list(struct_pack(name := key, value := value ->> '$') ORDER BY key), [])
            FROM json_each(record -> 'attributes') WHERE key IS NOT NULL) AS attributes
    FROM (SELECT *, {_RECORD} FROM business_lines)
    WHERE json_type(record, 'business_id') = 'VARCHAR' AND isfinite(stars)
      AND regexp_full_match(record ->> 'review_count', '-?[0-9]+')
      AND regexp_full_match(record ->> 'is_open', '-?[0-9]+')
      AND coalesce(json_type(record, 'attributes'), 'NULL') IN ('OBJECT', 'NULL')
)"""

_USER_RECORDS = f"""
user_records AS (
    SELECT file_name, line_no, record ->> 'user_id' AS user_id,
           try_cast(record ->> 'average_stars' AS DOUBLE) AS average_stars
    FROM (SELECT *, {_RECORD} FROM user_lines)
    WHERE json_type(record, 'user_id') = 'VARCHAR' AND isfinite(average_stars)
)"""

_CHECKIN_RECORDS = f"""
checkin_records AS (
    SELECT file_name, record ->> 'business_id' AS business_id, member.key AS slot,
           try_cast(member.value AS BIGINT) AS visits
    FROM (SELECT *, {_RECORD} FROM checkin_lines), json_each(record -> 'time') AS member
    WHERE json_type(record, 'business_id') = 'VARCHAR' AND json_type(record, 'time') = 'OBJECT'
    QUALIFY bool_and(member.type IN ('BIGINT', 'UBIGINT', 'NULL'))
        OVER (PARTITION BY file_name, line_no)
)"""

READ_RATINGS = f"""
WITH {RATING_LINES}
SELECT file_name, user_id, business_id, stars FROM judged_lines WHERE status = 'accepted'"""

READ_BUSINESSES = (
    f"WITH {_BUSINESS_RECORDS} SELECT * EXCLUDE (line_no) FROM business_records"
)

READ_USERS = f"WITH {_USER_RECORDS} SELECT * EXCLUDE (line_no) FROM user_records"

READ_CHECKINS = f"WITH {_CHECKIN_RECORDS} SELECT * FROM checkin_records"

DELIVERABLE_PREDICTIONS = """
SELECT predictor, user_id, business_id, score AS prediction
FROM stored_scores WHERE user_id != '' AND business_id != '' AND isfinite(score)"""

MERGED_CATALOG = f"""
WITH {_BUSINESS_RECORDS},
winners AS (
    SELECT * FROM business_records
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT business_id, stars, review_count, is_open, len(attributes)::INT AS attribute_count,
       if(business_id IN (SELECT business_id FROM businesses), 'updated', 'inserted') AS outcome,
       file_name
FROM winners
UNION ALL
SELECT business_id, stars, review_count, is_open, coalesce(cardinality(attributes), 0)::INT,
       'kept', NULL
FROM businesses ANTI JOIN winners USING (business_id)"""

MERGED_CHECKIN_TOTALS = f"""
WITH {VISITS}, {_CHECKIN_RECORDS}
SELECT business_id, weekday, sum(added)::BIGINT AS added, sum(total)::BIGINT AS total
FROM (SELECT business_id, weekday, 0 AS added, total FROM weekday_totals
      UNION ALL SELECT business_id, {WEEKDAY}, visits, visits FROM checkin_records)
WHERE weekday IS NOT NULL AND total IS NOT NULL GROUP BY ALL"""

MERGED_RATINGS = f"""
WITH {RATINGS}, {LATEST_EVENTS}
SELECT user_id, business_id, coalesce(e.stars, r.stars) AS stars, event_id,
       CASE WHEN event_id IS NULL THEN 'kept' WHEN r.stars IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM ratings r FULL JOIN latest_events e USING (user_id, business_id)"""

REFRESHED_SIMILARITY = f"""
SELECT refreshed.*, previous.similarity AS previous_similarity
FROM (WITH ratings AS ({MERGED_RATINGS}), {SIMILARITIES} FROM similarities) refreshed
LEFT JOIN ({ITEM_SIMILARITY}) previous USING (business_a, business_b)"""

CHANGED_PREDICTIONS = f"""
SELECT user_id, business_id, previous.prediction AS old_prediction, previous.path AS old_path,
       refreshed.prediction, refreshed.path
FROM (WITH ratings AS ({MERGED_RATINGS}), {PREDICTIONS} FROM predictions) refreshed
JOIN ({ITEM_CF_PREDICTIONS}) previous USING (user_id, business_id)
WHERE refreshed.path != previous.path OR abs(refreshed.prediction - previous.prediction) > 1e-9"""

_KEEP_LATEST_LINE = "QUALIFY row_number() OVER (PARTITION BY {} ORDER BY file_name DESC, line_no DESC) = 1"

# CTEs that shadow the stored tables with their post-merge versions.
TABLES_AFTER_DELIVERIES = f"""
{RATING_LINES}, {_BUSINESS_RECORDS}, {_CHECKIN_RECORDS}, {_USER_RECORDS}, {RATINGS},
train_ratings AS (
    FROM (FROM judged_lines WHERE status = 'accepted' UNION ALL BY NAME FROM ratings)
    {_KEEP_LATEST_LINE.format("user_id, business_id")}
),
user_profiles AS (
    FROM (FROM user_records UNION ALL BY NAME FROM main.user_profiles)
    {_KEEP_LATEST_LINE.format("user_id")}
),
businesses AS (
    FROM (SELECT * REPLACE (map_from_entries(attributes) AS attributes) FROM business_records
          UNION ALL BY NAME FROM main.businesses)
    {_KEEP_LATEST_LINE.format("business_id")}
),
checkins AS (
    FROM main.checkins UNION ALL SELECT business_id, map([slot], [visits]) FROM checkin_records
)"""
