WITH @winning_updates, new_quotes AS (FROM winning_updates), @upserted_silver,
@affected_quotes, quotes AS (FROM affected_quotes), @rebuilt_gold, @upserted_gold
SELECT * FROM upserted_gold
