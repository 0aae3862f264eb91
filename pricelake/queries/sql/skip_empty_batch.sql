WITH @stored_payloads, payloads AS (FROM stored_payloads),
@checked_sources, @documents, @entries, @entry_members, @cells, @prices
SELECT logical_date, if(count(price) = 0, 'empty', 'done') AS status, count(price) AS accepted
FROM (SELECT logical_date FROM payloads UNION SELECT logical_date + 1 FROM payloads)
LEFT JOIN (FROM prices WHERE reason IS NULL) USING (logical_date)
GROUP BY logical_date
