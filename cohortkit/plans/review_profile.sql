-- Profile of every review column: type, nulls, distinct values, mean, sd, exact quartiles, commonest level.
WITH long AS (
    SELECT 'review_id' AS col, 'bigint' AS type, 0 AS ord, CAST(review_id AS VARCHAR) AS text, CAST(review_id AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'employer_id' AS col, 'bigint' AS type, 1 AS ord, CAST(employer_id AS VARCHAR) AS text, CAST(employer_id AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'review_time' AS col, 'string' AS type, 2 AS ord, CAST(review_time AS VARCHAR) AS text, CAST(NULL AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'rating_overall' AS col, 'int' AS type, 3 AS ord, CAST(rating_overall AS VARCHAR) AS text, CAST(rating_overall AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'rating_ceo' AS col, 'string' AS type, 4 AS ord, CAST(rating_ceo AS VARCHAR) AS text, CAST(NULL AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'rating_business_outlook' AS col, 'string' AS type, 5 AS ord, CAST(rating_business_outlook AS VARCHAR) AS text, CAST(NULL AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'rating_recommend_to_friend' AS col, 'string' AS type, 6 AS ord, CAST(rating_recommend_to_friend AS VARCHAR) AS text, CAST(NULL AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'rating_work_life' AS col, 'double' AS type, 7 AS ord, CAST(rating_work_life AS VARCHAR) AS text, CAST(rating_work_life AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'rating_culture' AS col, 'double' AS type, 8 AS ord, CAST(rating_culture AS VARCHAR) AS text, CAST(rating_culture AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'rating_career' AS col, 'double' AS type, 9 AS ord, CAST(rating_career AS VARCHAR) AS text, CAST(rating_career AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'rating_comp' AS col, 'double' AS type, 10 AS ord, CAST(rating_comp AS VARCHAR) AS text, CAST(rating_comp AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'rating_senior_mgmt' AS col, 'double' AS type, 11 AS ord, CAST(rating_senior_mgmt AS VARCHAR) AS text, CAST(rating_senior_mgmt AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'is_current_job' AS col, 'int' AS type, 12 AS ord, CAST(is_current_job AS VARCHAR) AS text, CAST(is_current_job AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'job_ending_year' AS col, 'int' AS type, 13 AS ord, CAST(job_ending_year AS VARCHAR) AS text, CAST(job_ending_year AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'employment_status' AS col, 'string' AS type, 14 AS ord, CAST(employment_status AS VARCHAR) AS text, CAST(NULL AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'job_title' AS col, 'string' AS type, 15 AS ord, CAST(job_title AS VARCHAR) AS text, CAST(NULL AS DOUBLE) AS num FROM reviews
    UNION ALL
    SELECT 'location_name' AS col, 'string' AS type, 16 AS ord, CAST(location_name AS VARCHAR) AS text, CAST(NULL AS DOUBLE) AS num FROM reviews
), stats AS (
    SELECT col, type, ord, count(*) AS n_rows, count(*) FILTER (WHERE text IS NULL) AS n_null,
           count(DISTINCT text) AS n_distinct, avg(num) AS mean, stddev_samp(num) AS sd,
           quantile_cont(num, 0.25) AS q1, quantile_cont(num, 0.5) AS median, quantile_cont(num, 0.75) AS q3
    FROM long GROUP BY col, type, ord
), counts AS (
    SELECT col, text, num, count(*) AS cnt FROM long WHERE text IS NOT NULL GROUP BY col, text, num
), top AS (
    SELECT col, text AS top_level, cnt AS top_count FROM (
        SELECT *, row_number() OVER (PARTITION BY col ORDER BY cnt DESC, num ASC NULLS LAST, text ASC) AS r FROM counts
    ) WHERE r = 1
)
SELECT s.col AS "column", s.type AS type, s.n_rows::BIGINT AS n_rows, s.n_null::BIGINT AS n_null,
       s.n_distinct::BIGINT AS n_distinct, s.mean AS mean, s.sd AS sd, s.q1 AS q1, s.median AS median, s.q3 AS q3,
       t.top_level AS top_level, t.top_count::BIGINT AS top_count
FROM stats s LEFT JOIN top t ON s.col = t.col
