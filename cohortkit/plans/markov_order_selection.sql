-- Chains of order 1..5: transitions, log-likelihood, parameters, AIC and BIC.
WITH sessions AS (
-- @include clickstream_sessions
), pos AS (
    SELECT k.range AS k, pages, unnest(range(k.range + 1, len(pages) + 1)) AS j
    FROM sessions CROSS JOIN range(1, 6) k WHERE len(pages) > k.range
), tr AS (
    SELECT k, array_to_string(pages[j - k:j - 1], '>') AS context, pages[j] AS next FROM pos
), c AS (
    SELECT k, context, next, count(*) AS n FROM tr GROUP BY k, context, next
), pc AS (
    SELECT k, context, sum(n) AS total, count(*) AS n_next, sum(n * ln(n)) AS nln FROM c GROUP BY k, context
), po AS (
    SELECT k, sum(total) AS n_transitions, sum(nln - total * ln(total)) AS loglik, sum(n_next - 1) AS n_params
    FROM pc GROUP BY k
)
SELECT k::INTEGER AS "order", n_transitions::BIGINT AS n_transitions, loglik, n_params::BIGINT AS n_params,
       -2 * loglik + 2 * n_params AS aic, -2 * loglik + n_params * ln(n_transitions) AS bic
FROM po
