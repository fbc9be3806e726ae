"""DuckDB reference SQL for the ``evaluation`` queries."""

from starcast.queries.common_sql import HAS_IDS, RATINGS, TARGETS

MEAN_SCORES = f"""
mean_scores AS (
    SELECT predictor, user_id, business_id, avg(score) AS score
    FROM stored_scores WHERE {HAS_IDS} AND isfinite(score) GROUP BY ALL
),
paired AS (
    SELECT user_id, business_id, item.score AS item_score, model.score AS model_score
    FROM mean_scores item JOIN mean_scores model USING (user_id, business_id)
    WHERE item.predictor = 'item' AND model.predictor = 'model'
)"""

_MATCHES = f"""{TARGETS},
predictors AS (SELECT DISTINCT predictor FROM stored_scores),
matches AS (
    SELECT * FROM stored_scores JOIN labelled USING (user_id, business_id) WHERE isfinite(score)
)"""

_RMSE = "sqrt(avg((score - stars) ^ 2)) AS rmse"

_HISTORY_SIZE_BUCKET = """
CASE WHEN size >= 50 THEN '50+' WHEN size >= 10 THEN '10-49' WHEN size >= 3 THEN '3-9'
     WHEN size >= 1 THEN '1-2' ELSE '0' END AS history_size"""

RMSE = f"""
WITH {_MATCHES}
SELECT predictor, count(score) AS n, {_RMSE}
FROM predictors LEFT JOIN matches USING (predictor) GROUP BY ALL"""

ERROR_DISTRIBUTION = """
WITH bands AS (
    SELECT predictor, unnest([1, 2, 3, 4, 5]) AS band,
           unnest(['>=0 and <=1', '>1 and <=2', '>2 and <=3', '>3 and <=4', '>4 and <=5']) AS label
    FROM (SELECT DISTINCT predictor FROM stored_scores)
),
errors AS (
    SELECT predictor, score,
           if(abs(score - stars) <= 4, greatest(ceil(abs(score - stars)), 1), 5)::INT AS band
    FROM stored_scores JOIN target_pairs USING (user_id, business_id)
    WHERE score IS NOT NULL AND stars IS NOT NULL
)
SELECT predictor, band, label, count(score) AS n,
       n / nullif(sum(n) OVER (PARTITION BY predictor), 0) AS share
FROM bands LEFT JOIN errors USING (predictor, band) GROUP BY predictor, band, label"""

ERROR_BY_HISTORY_SIZE = f"""
WITH {_MATCHES}, {RATINGS},
sides AS (
    SELECT *, 'user' AS side, (SELECT count(*) FROM ratings WHERE user_id = m.user_id) AS size
    FROM matches m
    UNION ALL
    SELECT *, 'business', (SELECT count(*) FROM ratings WHERE business_id = m.business_id)
    FROM matches m
)
SELECT predictor, side, {_HISTORY_SIZE_BUCKET}, count(*) AS n, {_RMSE},
       avg(abs(score - stars)) AS mean_absolute_error
FROM sides GROUP BY ALL"""

WORST_PREDICTED_BUSINESSES = f"""
WITH {_MATCHES}
SELECT predictor, row_number() OVER (
           PARTITION BY predictor ORDER BY round(rmse, 9) DESC, business_id)::INT AS place,
       * EXCLUDE (predictor)
FROM (SELECT predictor, business_id, count(*) AS n, {_RMSE}, avg(score) AS mean_score,
             avg(stars) AS mean_stars
      FROM matches GROUP BY ALL HAVING n >= 10)
QUALIFY place <= 20"""

SCORE_CALIBRATION = f"""
WITH {_MATCHES}
SELECT predictor, floor(score * 2) / 2 AS bin_start, count(*) AS n, avg(score) AS mean_score,
       avg(stars) AS mean_stars
FROM matches GROUP BY ALL"""

RANKING_QUALITY = f"""
WITH {_MATCHES}, {MEAN_SCORES},
placed AS (
    SELECT *, row_number() OVER (per_user ORDER BY round(score, 9) DESC, business_id) AS place,
           row_number() OVER (per_user ORDER BY stars DESC) AS ideal_place
    FROM mean_scores JOIN targets USING (user_id, business_id) WHERE stars IS NOT NULL
    WINDOW per_user AS (PARTITION BY predictor, user_id)
),
gains AS (
    SELECT predictor, user_id, sum(stars / log2(place + 1)) FILTER (place <= 5) AS gain,
           sum(stars / log2(ideal_place + 1)) FILTER (ideal_place <= 5) AS ideal
    FROM placed GROUP BY ALL HAVING count(*) >= 2 AND ideal > 0
)
SELECT predictor, count(user_id) AS user_count, avg(gain / ideal) AS ndcg
FROM predictors LEFT JOIN gains USING (predictor) GROUP BY ALL"""

BLEND_WEIGHT_SWEEP = f"""
WITH {TARGETS}, {MEAN_SCORES},
errors AS (
    SELECT item_percent, count(*) AS n, sqrt(avg((item_percent / 100 * item_score
               + (1 - item_percent / 100) * model_score - stars) ^ 2)) AS rmse
    FROM (SELECT *, unnest(range(0, 101, 5))::INT AS item_percent
          FROM paired JOIN labelled USING (user_id, business_id))
    GROUP BY item_percent
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), item_percent) = 1 AS is_best FROM errors"""

BLEND_WEIGHTS_BY_HISTORY = f"""
WITH {TARGETS}, {MEAN_SCORES}, {RATINGS},
sized AS (
    SELECT {_HISTORY_SIZE_BUCKET}, item_score - model_score AS g, stars - model_score AS e
    FROM paired JOIN labelled USING (user_id, business_id)
    LEFT JOIN (SELECT user_id, count(*) AS size FROM ratings GROUP BY ALL) USING (user_id)
),
weights AS (
    SELECT history_size,
           if(sum(g * g) < 1e-12, 0.05, greatest(0, least(1, sum(g * e) / sum(g * g))))
               AS item_weight
    FROM sized GROUP BY ALL
)
SELECT history_size, count(*) AS n, item_weight,
       sqrt(avg((e - item_weight * g) ^ 2)) AS fitted_rmse,
       sqrt(avg((e - 0.05 * g) ^ 2)) AS fixed_rmse
FROM sized JOIN weights USING (history_size) GROUP BY history_size, item_weight"""
