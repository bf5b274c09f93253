WITH expected AS (SELECT * EXCLUDE (critical, clipped, arrived_at) FROM repaired),
found AS (SELECT * EXCLUDE (row_id, batch_no) FROM stored_events),
counted AS (
    SELECT parsed_ts::DATE AS event_date, 'raw' AS kind FROM parsed_rows WHERE parsed_ts IS NOT NULL
    UNION ALL SELECT event_date, 'event' FROM expected
    UNION ALL SELECT event_date, 'stored' FROM found
    UNION ALL SELECT event_date, 'missing' FROM (FROM expected EXCEPT ALL FROM found)
    UNION ALL SELECT event_date, 'surplus' FROM (FROM found EXCEPT ALL FROM expected)
)
SELECT event_date, count(*) FILTER (kind = 'raw') AS raw_rows,
       raw_rows - count(*) FILTER (kind = 'event') AS repeated_rows,
       count(*) FILTER (kind = 'stored') AS silver_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows,
       count(*) FILTER (kind = 'surplus') AS surplus_rows,
       missing_rows + surplus_rows = 0 AS reconciled
FROM counted
GROUP BY event_date
