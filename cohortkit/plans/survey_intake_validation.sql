-- Latest form per respondent checked for ranges and tenure labels, -99 read as missing.
WITH f AS (
-- @include latest_survey_forms
), c AS (
    SELECT resp_id,
    CASE
        WHEN x1 IS NULL OR x1 NOT IN ('Less than 1 year', '1 to 5 years', 'Over 5 years') THEN 'x1'
        WHEN x6 IS NOT NULL AND (x6 < 0 OR x6 > 10) THEN 'x6'
        WHEN x7 IS NOT NULL AND (x7 < 0 OR x7 > 10) THEN 'x7'
        WHEN x8 IS NOT NULL AND (x8 < 0 OR x8 > 10) THEN 'x8'
        WHEN x9 IS NOT NULL AND (x9 < 0 OR x9 > 10) THEN 'x9'
        WHEN x10 IS NOT NULL AND (x10 < 0 OR x10 > 10) THEN 'x10'
        WHEN x11 IS NOT NULL AND (x11 < 0 OR x11 > 10) THEN 'x11'
        WHEN x12 IS NOT NULL AND (x12 < 0 OR x12 > 10) THEN 'x12'
        WHEN x13 IS NOT NULL AND (x13 < 0 OR x13 > 10) THEN 'x13'
        WHEN x14 IS NOT NULL AND (x14 < 0 OR x14 > 10) THEN 'x14'
        WHEN x15 IS NOT NULL AND (x15 < 0 OR x15 > 10) THEN 'x15'
        WHEN x16 IS NOT NULL AND (x16 < 0 OR x16 > 10) THEN 'x16'
        WHEN x17 IS NOT NULL AND (x17 < 0 OR x17 > 10) THEN 'x17'
        WHEN x18 IS NOT NULL AND (x18 < 0 OR x18 > 10) THEN 'x18'
        WHEN x19 IS NOT NULL AND (x19 < 0 OR x19 > 10) THEN 'x19'
        WHEN x20 IS NOT NULL AND (x20 < 0 OR x20 > 10) THEN 'x20'
        WHEN x21 IS NOT NULL AND (x21 < 0 OR x21 > 10) THEN 'x21'
        WHEN x22 IS NOT NULL AND (x22 < 0 OR x22 > 10) THEN 'x22'
        WHEN nullif(imag1, -99) IS NOT NULL AND (nullif(imag1, -99) < 1 OR nullif(imag1, -99) > 7) THEN 'imag1'
        WHEN nullif(imag2, -99) IS NOT NULL AND (nullif(imag2, -99) < 1 OR nullif(imag2, -99) > 7) THEN 'imag2'
        WHEN nullif(expe1, -99) IS NOT NULL AND (nullif(expe1, -99) < 1 OR nullif(expe1, -99) > 7) THEN 'expe1'
        WHEN nullif(expe2, -99) IS NOT NULL AND (nullif(expe2, -99) < 1 OR nullif(expe2, -99) > 7) THEN 'expe2'
        WHEN nullif(loy1, -99) IS NOT NULL AND (nullif(loy1, -99) < 1 OR nullif(loy1, -99) > 7) THEN 'loy1'
        WHEN nullif(loy2, -99) IS NOT NULL AND (nullif(loy2, -99) < 1 OR nullif(loy2, -99) > 7) THEN 'loy2'
        WHEN nullif(loy3, -99) IS NOT NULL AND (nullif(loy3, -99) < 1 OR nullif(loy3, -99) > 7) THEN 'loy3'
        WHEN nullif(val1, -99) IS NOT NULL AND (nullif(val1, -99) < 1 OR nullif(val1, -99) > 7) THEN 'val1'
        WHEN nullif(val2, -99) IS NOT NULL AND (nullif(val2, -99) < 1 OR nullif(val2, -99) > 7) THEN 'val2'
        WHEN nullif(val3, -99) IS NOT NULL AND (nullif(val3, -99) < 1 OR nullif(val3, -99) > 7) THEN 'val3'
    END AS reason,
    (x6 IS NULL)::INTEGER + (x7 IS NULL)::INTEGER + (x8 IS NULL)::INTEGER + (x9 IS NULL)::INTEGER + (x10 IS NULL)::INTEGER + (x11 IS NULL)::INTEGER + (x12 IS NULL)::INTEGER + (x13 IS NULL)::INTEGER + (x14 IS NULL)::INTEGER + (x15 IS NULL)::INTEGER + (x16 IS NULL)::INTEGER + (x17 IS NULL)::INTEGER + (x18 IS NULL)::INTEGER + (x19 IS NULL)::INTEGER + (x20 IS NULL)::INTEGER + (x21 IS NULL)::INTEGER + (x22 IS NULL)::INTEGER + (nullif(imag1, -99) IS NULL)::INTEGER + (nullif(imag2, -99) IS NULL)::INTEGER + (nullif(expe1, -99) IS NULL)::INTEGER + (nullif(expe2, -99) IS NULL)::INTEGER + (nullif(loy1, -99) IS NULL)::INTEGER + (nullif(loy2, -99) IS NULL)::INTEGER + (nullif(loy3, -99) IS NULL)::INTEGER + (nullif(val1, -99) IS NULL)::INTEGER + (nullif(val2, -99) IS NULL)::INTEGER + (nullif(val3, -99) IS NULL)::INTEGER AS n_missing
    FROM f
)
SELECT resp_id, reason IS NULL AS valid, n_missing::INTEGER AS n_missing, reason FROM c
