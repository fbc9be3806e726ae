"""DuckDB SQL equivalents of the ``neighbourhoods`` queries."""

from starcast.queries.common_sql import (
    BASELINE,
    BUSINESS_AVERAGE,
    BUSINESS_AVERAGES,
    JOIN_AVERAGES,
    RATINGS,
    TARGETS,
    USER_AVERAGE,
    USER_AVERAGES,
)

# The next three fragments require a CTE named ``ratings``. Each includes the previous fragment.
SIMILARITIES = f"""{BUSINESS_AVERAGES},
deviations AS (
    SELECT user_id, business_id, stars - {BUSINESS_AVERAGE} AS deviation
    FROM ratings LEFT JOIN business_averages USING (business_id)
),
cosines AS (
    SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS co_raters,
           sum(a.deviation * b.deviation)
               / nullif(sqrt(sum(a.deviation ^ 2) * sum(b.deviation ^ 2)), 0) AS cosine
    FROM deviations a JOIN deviations b ON a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY ALL
),
any_overlap AS (
    SELECT business_a, business_b, co_raters, if(abs(cosine) < 1e-9, 0, cosine) AS similarity
    FROM cosines WHERE cosine IS NOT NULL
),
similarities AS (
    SELECT *, similarity * sqrt(abs(similarity)) AS weight FROM any_overlap WHERE co_raters >= 3
)"""

NEIGHBOURS = f"""{SIMILARITIES}, {USER_AVERAGES}, {TARGETS},
baselines AS (SELECT user_id, business_id, {BASELINE} AS baseline FROM targets {JOIN_AVERAGES}),
other_ratings AS (
    SELECT t.user_id, t.business_id, d.business_id AS neighbour_id, deviation,
           least(t.business_id, d.business_id) AS business_a,
           greatest(t.business_id, d.business_id) AS business_b
    FROM targets t JOIN deviations d ON t.user_id = d.user_id AND t.business_id != d.business_id
),
neighbours AS (SELECT * FROM other_ratings LEFT JOIN similarities USING (business_a, business_b))"""

PREDICTIONS = f"""{NEIGHBOURS},
paths AS (
    SELECT user_id, business_id, baseline, sum(weight * deviation) / sum(abs(weight)) AS shift,
           CASE WHEN user_id NOT IN (SELECT user_id FROM ratings) THEN 'cold_user'
                WHEN count(weight) < count(neighbour_id) THEN 'undefined_neighbour'
                WHEN coalesce(sum(abs(weight)), 0) = 0 THEN 'zero_weight'
                ELSE 'neighbours' END AS path
    FROM baselines LEFT JOIN neighbours USING (user_id, business_id)
    GROUP BY user_id, business_id, baseline
),
predictions AS (
    SELECT user_id, business_id, baseline, path,
           greatest(0, least(5, baseline + if(path = 'neighbours', shift, 0))) AS prediction
    FROM paths
)"""

_MOST_SIMILAR = """
most_similar AS (
    SELECT *, row_number() OVER (
               PARTITION BY business_id
               ORDER BY round(similarity, 9) DESC, co_raters DESC, similar_id)::INT AS place
    FROM (SELECT business_a AS business_id, business_b AS similar_id, * FROM similarities
          UNION ALL SELECT business_b, business_a, * FROM similarities)
    WHERE similarity > 0
    QUALIFY place <= 10
)"""

_CO_RATERS = """
co_rated AS (
    SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS co_raters
    FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY ALL HAVING count(*) >= 3
)"""

_PREDICT_FROM_SELECTED_NEIGHBOURS = """
SELECT user_id, business_id, count(weight) AS neighbours_used,
       greatest(0, least(5, baseline + coalesce(sum(weight * deviation) / sum(abs(weight)), 0)))
           AS prediction
FROM baselines LEFT JOIN used USING (user_id, business_id)
GROUP BY user_id, business_id, baseline"""

USER_HISTORIES = f"""
WITH {RATINGS}
SELECT user_id, count(*) AS rating_count,
       list(struct_pack(business_id, stars) ORDER BY business_id) AS history
FROM ratings GROUP BY user_id"""

USER_HISTORY_PAGES = f"""
WITH {RATINGS}
SELECT user_id, (place // 1000 + 1)::INT AS page_no, rating_count,
       list(struct_pack(business_id, stars) ORDER BY business_id) AS history
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY business_id) - 1 AS place,
             count(*) OVER (PARTITION BY user_id) AS rating_count
      FROM ratings)
GROUP BY ALL"""

BUSINESS_RATERS = f"""
WITH {RATINGS}
SELECT business_id, (place // 1000 + 1)::INT AS page_no, rater_count,
       list(struct_pack(user_id, stars) ORDER BY user_id) AS raters
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1 AS place,
             count(*) OVER (PARTITION BY business_id) AS rater_count
      FROM ratings)
GROUP BY ALL"""

GLOBAL_MEANS = f"""
WITH {BUSINESS_AVERAGES}, {USER_AVERAGES}
SELECT avg(mu) AS business_mean, count(*) AS business_count,
       (SELECT avg(nu) FROM user_averages) AS user_mean,
       (SELECT count(*) FROM user_averages) AS user_count
FROM business_averages"""

BASELINE_PREDICTIONS = f"""
WITH {TARGETS}, {BUSINESS_AVERAGES}, {USER_AVERAGES}
SELECT user_id, business_id, {USER_AVERAGE} AS user_average,
       {BUSINESS_AVERAGE} AS business_average, {BASELINE} AS prediction
FROM targets {JOIN_AVERAGES}"""

_BIAS_ITERATION = """
business_{now} AS MATERIALIZED (
    SELECT business_id, sum(residual - user_bias) / (count(*) + 5) AS business_bias
    FROM residuals JOIN user_{last} USING (user_id) GROUP BY ALL
),
user_{now} AS MATERIALIZED (
    SELECT user_id, sum(residual - business_bias) / (count(*) + 5) AS user_bias
    FROM residuals JOIN business_{now} USING (business_id) GROUP BY ALL
)"""

BIAS_BASELINE = f"""
WITH {RATINGS}, {TARGETS},
residuals AS (SELECT *, stars - avg(stars) OVER () AS residual FROM ratings),
user_0 AS (SELECT DISTINCT user_id, 0 AS user_bias FROM ratings),
{",".join(_BIAS_ITERATION.format(last=iteration, now=iteration + 1) for iteration in range(10))}
SELECT *, greatest(0, least(5, (SELECT avg(stars) FROM ratings) + user_bias + business_bias))
           AS prediction
FROM (SELECT user_id, business_id, coalesce(user_bias, 0) AS user_bias,
             coalesce(business_bias, 0) AS business_bias
      FROM targets LEFT JOIN user_10 USING (user_id) LEFT JOIN business_10 USING (business_id))"""

CO_RATER_COUNTS = f"WITH {RATINGS}, {_CO_RATERS} SELECT * FROM co_rated"

SHARED_AUDIENCES = f"""
WITH {RATINGS}, {_CO_RATERS},
sizes AS (SELECT business_id, count(*) AS n FROM ratings GROUP BY ALL)
SELECT co_rated.*, co_raters / (a.n + b.n - co_raters) AS overlap
FROM co_rated JOIN sizes a ON a.business_id = business_a JOIN sizes b ON b.business_id = business_b
WHERE 10 * co_raters >= 3 * (a.n + b.n - co_raters)"""

ITEM_SIMILARITY = f"WITH {RATINGS}, {SIMILARITIES} SELECT * FROM similarities"

TOP_SIMILAR_BUSINESSES = f"""
WITH {RATINGS}, {SIMILARITIES}, {_MOST_SIMILAR}
SELECT business_id, place, similar_id, co_raters, similarity FROM most_similar"""

SIMILARITY_CLUSTERS = f"""
WITH RECURSIVE {RATINGS}, {SIMILARITIES},
links AS (
    SELECT unnest([business_a, business_b]) AS business_id,
           unnest([business_b, business_a]) AS other
    FROM similarities WHERE co_raters >= 5 AND round(similarity, 9) >= 0.8
),
reached AS (
    SELECT business_id, business_id AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (business_id) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT business_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)"""

ITEM_CF_PREDICTIONS = f"""
WITH {RATINGS}, {PREDICTIONS} SELECT user_id, business_id, prediction, path FROM predictions"""

ITEM_CF_SKIP_UNDEFINED = f"""
WITH {RATINGS}, {NEIGHBOURS}, used AS (SELECT * FROM neighbours WHERE weight != 0)
{_PREDICT_FROM_SELECTED_NEIGHBOURS}"""

ITEM_CF_NEAREST_POSITIVE = f"""
WITH {RATINGS}, {NEIGHBOURS},
used AS (
    SELECT * FROM neighbours WHERE weight > 0
    QUALIFY row_number() OVER (
        PARTITION BY user_id, business_id
        ORDER BY round(similarity, 9) DESC, co_raters DESC, neighbour_id) <= 10
)
{_PREDICT_FROM_SELECTED_NEIGHBOURS}"""

TARGET_NEIGHBOURS = f"""
WITH {RATINGS}, {NEIGHBOURS}
SELECT user_id, business_id, neighbour_id, deviation, weight,
       if(count(weight) OVER target = count(*) OVER target,
          weight * deviation / nullif(sum(abs(weight)) OVER target, 0), NULL) AS contribution
FROM neighbours WINDOW target AS (PARTITION BY user_id, business_id)"""

CF_PATH_COVERAGE = f"""
WITH {RATINGS}, {PREDICTIONS},
sizes AS (SELECT path, count(*) AS pairs FROM predictions GROUP BY ALL),
errors AS (
    SELECT path, count(*) AS n, sqrt(avg((prediction - stars) ^ 2)) AS rmse,
           sqrt(avg((baseline - stars) ^ 2)) AS baseline_rmse
    FROM predictions JOIN labelled USING (user_id, business_id) GROUP BY ALL
)
SELECT path, coalesce(pairs, 0) AS targets, coalesce(pairs, 0) / sum(pairs) OVER () AS share,
       coalesce(n, 0) AS n, rmse, baseline_rmse
FROM (SELECT unnest(['cold_user', 'undefined_neighbour', 'zero_weight', 'neighbours']) AS path)
LEFT JOIN sizes USING (path) LEFT JOIN errors USING (path)"""

CF_PARAMETER_SWEEP = f"""
WITH {RATINGS}, {NEIGHBOURS},
by_minimum AS (
    SELECT *, unnest([2, 3, 5]) AS min_co_raters
    FROM baselines LEFT JOIN other_ratings USING (user_id, business_id)
    LEFT JOIN any_overlap USING (business_a, business_b)
),
weighted AS (
    SELECT *,
           if(co_raters >= min_co_raters, sign(similarity) * abs(similarity) ^ exponent, NULL) AS w
    FROM (SELECT *, unnest([1.0, 1.5, 2.5])::DOUBLE AS exponent FROM by_minimum)
),
shifts AS (
    SELECT user_id, business_id, baseline, min_co_raters, exponent, on_undefined,
           if(on_undefined = 'skip' OR count(w) = count(neighbour_id),
              sum(w * deviation) / nullif(sum(abs(w)), 0), NULL) AS shift
    FROM (SELECT *, unnest(['baseline', 'skip']) AS on_undefined FROM weighted)
    GROUP BY user_id, business_id, baseline, min_co_raters, exponent, on_undefined
)
SELECT min_co_raters, exponent, on_undefined, count(*) AS n, count(shift) AS from_neighbours,
       sqrt(avg((greatest(0, least(5, baseline + coalesce(shift, 0))) - stars) ^ 2)) AS rmse
FROM shifts JOIN labelled USING (user_id, business_id) GROUP BY ALL"""

TOP_RECOMMENDATIONS = f"""
WITH {RATINGS}, {SIMILARITIES}, {USER_AVERAGES}, {_MOST_SIMILAR},
supported AS (
    SELECT user_id, similar_id AS business_id, count(*) AS support,
           sum(weight * deviation) / sum(weight) AS shift
    FROM deviations JOIN most_similar USING (business_id) GROUP BY user_id, similar_id
),
candidates AS (
    SELECT user_id, business_id, support, {BASELINE} + shift AS score
    FROM (SELECT * FROM supported ANTI JOIN ratings USING (user_id, business_id)) {JOIN_AVERAGES}
)
SELECT user_id, row_number() OVER (
           PARTITION BY user_id
           ORDER BY round(score, 9) DESC, support DESC, business_id)::INT AS place,
       business_id, support, score
FROM candidates QUALIFY place <= 10"""
