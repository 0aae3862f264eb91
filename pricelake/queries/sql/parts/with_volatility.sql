-- "ranges" with their volatility, rounded half away from zero in whole-number arithmetic.
SELECT * EXCLUDE (low, span, rounded),
    CASE WHEN abs(rounded) < 1e10 THEN (rounded::DECIMAL(10, 0) * 0.0001)::DECIMAL(10, 4) END
        AS volatility_pct
FROM (
    SELECT *,
        nullif((min_price * 10000000000)::HUGEINT, 0) AS low,
        ((max_price - min_price) * 10000000000)::HUGEINT AS span,
        sign(low) * ((2000000 * span + abs(low)) // (2 * abs(low))) AS rounded
    FROM ranges
)
