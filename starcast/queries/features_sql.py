"""DuckDB reference SQL for the ``features`` queries."""

from starcast.queries.common_sql import (
    HAS_IDS,
    RATINGS,
    TARGETS,
    USER_AVERAGE,
    USER_AVERAGES,
    VISITS,
    WEEKDAY,
)

_ATTRIBUTES = """
entries AS (
    SELECT *, CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS nested
    FROM (SELECT business_id, unnest(map_keys(attributes)) AS name,
                 unnest(map_values(attributes)) AS text
          FROM businesses)
    WHERE text IS NOT NULL
),
flat AS (
    SELECT business_id, name AS attribute_name, text AS attribute_value, true AS is_string
    FROM entries WHERE NOT nested
    UNION ALL
    SELECT business_id, member.key, member.value ->> '$', member.type = 'VARCHAR'
    FROM entries, json_each(if(nested, text, '{}')) AS member WHERE member.type != 'NULL'
),
vocabulary AS (
    SELECT attribute_name, (row_number() OVER (ORDER BY attribute_name) - 1)::INT AS flag_index
    FROM flat
    WHERE is_string AND contains(attribute_value, 'False') AND NOT contains(attribute_value, '{')
    GROUP BY attribute_name
),
flagged AS (
    SELECT business_id, list_transform(names, lambda name:
               CASE attributes[name] WHEN 'True' THEN 1 WHEN 'False' THEN 0 ELSE -1 END) AS flags
    FROM (SELECT *, (SELECT coalesce(list(attribute_name ORDER BY flag_index), []) FROM vocabulary)
                        AS names
          FROM businesses)
    WHERE business_id IN (SELECT business_id FROM entries WHERE text IN ('True', 'False'))
)"""

_BUSINESS_FEATURE_CTES = f"""{_ATTRIBUTES}, {VISITS},
described AS (
    SELECT business_id, stars AS business_stars, review_count, is_open, peak_weekday, flags
    FROM businesses JOIN peaks USING (business_id) JOIN flagged USING (business_id)
    WHERE isfinite(stars) AND review_count IS NOT NULL AND is_open IS NOT NULL
)"""

_ENRICHED = f"""{_BUSINESS_FEATURE_CTES}, {RATINGS}, {TARGETS}, {USER_AVERAGES},
pairs AS (SELECT 'train' AS dataset, * FROM ratings UNION ALL SELECT 'target', * FROM targets),
enriched AS (
    SELECT * FROM pairs
    LEFT JOIN user_averages USING (user_id) LEFT JOIN described USING (business_id)
)"""

_IMPUTATION_VALUES = f"""{_ENRICHED},
matched AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, is_open) AS open_pairs,
           count(*) OVER (PARTITION BY dataset, peak_weekday) AS weekday_pairs
    FROM enriched WHERE flags IS NOT NULL
),
fills AS (
    SELECT dataset, count(user_id) AS matched_pairs,
           round_even(sum(business_stars * 10) / count(user_id), 0) / 10 AS fill_stars,
           round_even(avg(review_count), 0)::BIGINT AS fill_review_count,
           first(is_open ORDER BY open_pairs DESC, is_open) AS fill_is_open,
           first(peak_weekday ORDER BY weekday_pairs DESC, peak_weekday) AS fill_peak_weekday
    FROM (SELECT unnest(['target', 'train']) AS dataset) LEFT JOIN matched USING (dataset)
    GROUP BY dataset
)"""

MATRIX = f"""{_IMPUTATION_VALUES},
matrix AS (
    SELECT dataset, user_id, business_id, stars,
           [{USER_AVERAGE}] || if(
               flags IS NULL,
               (SELECT [fill_stars, fill_review_count, fill_is_open, fill_peak_weekday]
                FROM fills WHERE dataset = 'target')
                   || (SELECT coalesce(list(-1), []) FROM vocabulary),
               [business_stars, review_count, is_open, peak_weekday] || flags) AS features,
           flags IS NULL AS imputed
    FROM enriched
)"""

_FEATURE_VALUES = f"""{MATRIX},
cells AS (
    SELECT * EXCLUDE (features), unnest(features) AS value,
           (generate_subscripts(features, 1) - 1)::INT AS feature_index
    FROM matrix
),
feature_names AS (
    SELECT unnest([0, 1, 2, 3, 4]) AS feature_index,
           unnest(['user_average', 'business_stars', 'review_count', 'is_open', 'peak_weekday'])
               AS feature_name
    UNION ALL SELECT flag_index + 5, attribute_name FROM vocabulary
),
quartiles AS (
    SELECT feature_index, feature_name, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           if(q3 - q1 >= 1e-9, q3 - q1, 1) AS divisor
    FROM feature_names LEFT JOIN (FROM cells WHERE dataset = 'train') USING (feature_index)
    GROUP BY feature_index, feature_name
)"""

CHECKINS_BY_WEEKDAY = f"WITH {VISITS} SELECT * FROM weekday_totals"

UNKNOWN_CHECKIN_WEEKDAYS = f"""
WITH {VISITS}
SELECT split_part(slot, '-', 1) AS day_name, count(*) AS entries, sum(visits)::BIGINT AS visits
FROM slot_entries WHERE ({WEEKDAY}) IS NULL GROUP BY ALL"""

PEAK_WEEKDAY = f"WITH {VISITS} SELECT * FROM peaks"

FLATTEN_ATTRIBUTES = f"WITH {_ATTRIBUTES} SELECT * EXCLUDE (is_string) FROM flat"

ATTRIBUTE_VOCABULARY = f"WITH {_ATTRIBUTES} SELECT * FROM vocabulary"

ATTRIBUTE_FLAGS = f"WITH {_ATTRIBUTES} SELECT * FROM flagged"

BUSINESS_FEATURES = f"WITH {_BUSINESS_FEATURE_CTES} SELECT * RENAME (business_stars AS stars) FROM described"

USER_SOCIAL_FEATURES = """
SELECT user_id,
       coalesce(len(list_distinct(list_filter(friends, lambda id: id != user_id))), 0)
           AS friend_count,
       coalesce(list_sum(map_values(compliments)), 0)::BIGINT AS compliment_count
FROM user_profiles"""

ENRICH_RATINGS = f"WITH {_ENRICHED} SELECT * RENAME (nu AS user_average) FROM enriched"

IMPUTATION_STATS = f"WITH {_IMPUTATION_VALUES} SELECT * FROM fills"

FEATURE_COVERAGE = f"""
WITH {_ENRICHED},
reasons AS (
    SELECT business_id,
           CASE WHEN NOT coalesce(isfinite(stars + review_count + is_open), false)
                    THEN 'missing_number'
                WHEN business_id NOT IN (SELECT business_id FROM peaks) THEN 'no_checkins'
                WHEN business_id NOT IN (SELECT business_id FROM flagged) THEN 'no_flags'
                ELSE 'complete' END AS known_reason
    FROM businesses
)
SELECT dataset, coalesce(known_reason, 'not_in_catalog') AS reason, count(*) AS pair_count,
       count(DISTINCT business_id) AS business_count, count(*) - count(nu) AS pairs_without_user
FROM enriched LEFT JOIN reasons USING (business_id) GROUP BY ALL"""

SCALER_STATS = f"WITH {_FEATURE_VALUES} SELECT * FROM quartiles"

ROBUST_SCALE = f"""
WITH {_FEATURE_VALUES}
SELECT dataset, user_id, business_id, stars,
       list(if(abs(scaled) < 1e-9, 0, scaled) ORDER BY feature_index) AS scaled
FROM (SELECT *, (value - median) / divisor AS scaled
      FROM cells JOIN quartiles USING (feature_index))
GROUP BY ALL"""

FEATURE_PROFILE = f"""
WITH {_FEATURE_VALUES},
training AS (
    SELECT feature_index, avg(value) AS train_mean, stddev_pop(value) AS train_stddev,
           if(count(DISTINCT value) > 1 AND count(DISTINCT stars) > 1, corr(value, stars), NULL)
               AS correlation
    FROM cells WHERE dataset = 'train' AND value IS NOT NULL GROUP BY ALL
),
target_means AS (
    SELECT feature_index, avg(value) AS target_mean FROM cells WHERE dataset = 'target' GROUP BY ALL
)
SELECT feature_index, feature_name, train_mean, train_stddev, target_mean, correlation
FROM feature_names
LEFT JOIN training USING (feature_index) LEFT JOIN target_means USING (feature_index)"""

_CHECK = """
SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) FILTER (fails) AS failing_rows,
       count(*) AS total_rows
FROM (SELECT {fails} AS fails FROM {table} t)"""

_RATING_CHECKS = {
    "null_id": f"NOT ({HAS_IDS})",
    "bad_stars": "stars IS NULL OR stars NOT BETWEEN 1 AND 5",
    "repeated_pair": f"{HAS_IDS} AND row_number() OVER (PARTITION BY user_id, business_id) > 1",
    "unknown_user": "user_id NOT IN (SELECT user_id FROM user_profiles)",
    "unknown_business": "business_id NOT IN (SELECT business_id FROM businesses)",
}

_CHECKS = {
    "train_ratings": _RATING_CHECKS,
    "target_pairs": {
        **_RATING_CHECKS,
        "in_training": """EXISTS (
            FROM train_ratings r WHERE r.user_id = t.user_id AND r.business_id = t.business_id)""",
    },
    "user_profiles": {"missing_number": "isfinite(average_stars) IS NOT TRUE"},
    "businesses": {
        "missing_number": "isfinite(stars + review_count + is_open) IS NOT TRUE"
    },
    "checkins": {
        "null_id": "business_id IS NULL",
        "bad_slot": f"""len(list_filter(
            map_keys(slots), lambda slot: slots[slot] IS NULL OR ({WEEKDAY}) IS NULL)) > 0""",
    },
}

INPUT_VALIDATION = " UNION ALL ".join(
    _CHECK.format(table=table, name=name, fails=failure_condition)
    for table, checks in _CHECKS.items()
    for name, failure_condition in checks.items()
)
