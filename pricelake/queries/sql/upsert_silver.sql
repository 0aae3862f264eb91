WITH @winning_updates, new_quotes AS (SELECT * EXCLUDE (update_id) FROM winning_updates),
@upserted_silver
SELECT * FROM upserted_silver
