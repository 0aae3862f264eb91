WITH @winning_updates, quotes AS (FROM winning_updates), @daily_stats
SELECT * EXCLUDE (total) FROM daily_stats
