-- Per visitor: sessions, events, Buy and Defer sessions, conversion, first and last event time.
WITH sessions AS (
-- @include clickstream_sessions
)
SELECT visitor_id, count(*)::BIGINT AS n_sessions, sum(n_events)::BIGINT AS n_events,
       count(*) FILTER (WHERE outcome = 'Buy')::BIGINT AS n_buy,
       count(*) FILTER (WHERE outcome = 'Defer')::BIGINT AS n_defer,
       count(*) FILTER (WHERE outcome = 'Buy') / count(*) AS conversion,
       min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM sessions GROUP BY visitor_id
