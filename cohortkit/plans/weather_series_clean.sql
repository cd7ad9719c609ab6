-- Per station: distinct readings, span, commonest step, gaps, missing steps, sentinel and null-target counts.
WITH d AS (
    SELECT DISTINCT * FROM weather_readings
), t AS (
    SELECT DISTINCT station_id, read_at FROM d
), df AS (
    SELECT station_id, epoch_us(read_at) - lag(epoch_us(read_at)) OVER (PARTITION BY station_id ORDER BY read_at) AS d FROM t
), m AS (
    SELECT station_id, d AS step FROM (
        SELECT station_id, d, row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, d) AS r
        FROM df WHERE d IS NOT NULL GROUP BY station_id, d
    ) WHERE r = 1
), g AS (
    SELECT df.station_id, count(*) FILTER (WHERE df.d > m.step) AS n_gaps,
           coalesce(sum(CASE WHEN df.d > m.step THEN df.d // m.step - 1 END), 0) AS missing
    FROM df JOIN m ON df.station_id = m.station_id WHERE df.d IS NOT NULL GROUP BY df.station_id
), p AS (
    SELECT station_id, count(DISTINCT read_at) AS n_readings, min(read_at) AS first_at, max(read_at) AS last_at,
           count(*) FILTER (WHERE wv_m_s = -9999 OR max_wv_m_s = -9999) AS n_sentinel,
           count(*) FILTER (WHERE t_degc IS NULL) AS n_null_target
    FROM d GROUP BY station_id
)
SELECT p.station_id AS station_id, p.n_readings::BIGINT AS n_readings, p.first_at AS first_at, p.last_at AS last_at,
       (m.step // 1000000)::BIGINT AS step_seconds, coalesce(g.n_gaps, 0)::BIGINT AS n_gaps,
       coalesce(g.missing, 0)::BIGINT AS missing_steps, p.n_sentinel::BIGINT AS n_sentinel,
       p.n_null_target::BIGINT AS n_null_target
FROM p LEFT JOIN m ON p.station_id = m.station_id LEFT JOIN g ON p.station_id = g.station_id
