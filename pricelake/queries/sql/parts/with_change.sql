-- "compared" with its change from "previous", rounded likewise.
SELECT * EXCLUDE (base, rounded),
    CASE
        WHEN base IS NULL THEN 0
        WHEN abs(rounded) < 1e10 THEN rounded::DECIMAL(10, 0) * 0.0001
    END::DECIMAL(10, 4) AS daily_change_pct
FROM (
    SELECT *,
        nullif((previous * 10000000000)::HUGEINT * quote_count, 0) AS base,
        sign(total - base) * sign(base)
            * ((2000000 * abs(total - base) + abs(base)) // (2 * abs(base))) AS rounded
    FROM compared
)
