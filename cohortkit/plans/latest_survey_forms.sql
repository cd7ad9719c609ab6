-- Latest form per respondent (a resubmission supersedes the earlier one).
SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY resp_id ORDER BY submitted_at DESC) AS r FROM survey_responses
) WHERE r = 1
