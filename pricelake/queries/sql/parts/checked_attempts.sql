-- Every attempt once, and whether it is good.
SELECT DISTINCT *, coalesce(http_status < 400 AND json_valid(body), false) AS is_good
FROM api_responses
