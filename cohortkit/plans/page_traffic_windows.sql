-- Views, distinct sessions and purchases per event hour and page, one row per event_id, canonical pages only.
WITH ev AS (
    SELECT DISTINCT ON (event_id) event_id, session_key, event_ts,
        CASE WHEN regexp_matches(lower(trim(page)), '^p([1-9]|1[0-9]|20)$') THEN upper(trim(page))
             WHEN lower(trim(page)) = 'buy' THEN 'Buy'
             WHEN lower(trim(page)) = 'defer' THEN 'Defer' END AS page
    FROM page_events
)
SELECT date_trunc('hour', event_ts) AS hour, page, count(*)::BIGINT AS views,
       count(DISTINCT session_key)::BIGINT AS sessions, count(*) FILTER (WHERE page = 'Buy')::BIGINT AS buys
FROM ev WHERE page IS NOT NULL
GROUP BY 1, 2
