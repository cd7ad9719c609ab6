-- Pearson correlation and pair count for every ordered pair of x6..x22, pairwise deletion.
WITH f AS (
-- @include latest_survey_forms
), l AS (
    UNPIVOT (SELECT resp_id, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22 FROM f) ON x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22 INTO NAME item VALUE v
)
SELECT a.item AS a, b.item AS b, count(*)::BIGINT AS n, corr(a.v, b.v) AS r
FROM l a JOIN l b ON a.resp_id = b.resp_id AND a.item <> b.item
GROUP BY a.item, b.item
