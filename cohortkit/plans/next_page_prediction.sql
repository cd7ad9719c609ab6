-- Likeliest next page for each open session under the first-order chain (START before each first page).
WITH sessions AS (
-- @include clickstream_sessions
), tr AS (
    SELECT unnest(list_prepend('START', pages)[1:len(pages)]) AS from_state, unnest(pages) AS to_state FROM sessions
), c AS (
    SELECT from_state, to_state, count(*) AS n FROM tr GROUP BY from_state, to_state
), p AS (
    SELECT *, n / sum(n) OVER (PARTITION BY from_state) AS prob FROM c
), best AS (
    SELECT from_state, to_state, prob FROM (
        SELECT *, row_number() OVER (PARTITION BY from_state ORDER BY prob DESC, to_state) AS r FROM p
    ) WHERE r = 1
)
SELECT s.session_key AS session_key, s.pages[-1] AS last_page, b.to_state AS next_page, b.prob AS prob
FROM sessions s LEFT JOIN best b ON s.pages[-1] = b.from_state
WHERE s.outcome IS NULL AND len(s.pages) > 0
