WITH changes AS (
    SELECT device_id, firmware_version, updated_at AS since
    FROM device_states
    WINDOW device AS (PARTITION BY device_id ORDER BY updated_at NULLS FIRST)
    QUALIFY row_number() OVER device = 1
         OR firmware_version IS DISTINCT FROM lag(firmware_version) OVER device
),
periods AS (
    SELECT *, lead(since) OVER (PARTITION BY device_id ORDER BY since NULLS FIRST) AS until
    FROM changes
),
counted AS (
    SELECT p.device_id, firmware_version, since,
           count(event_id) AS events, count(*) FILTER (critical) AS critical_events
    FROM periods p
    LEFT JOIN repaired e ON e.device_id = p.device_id
         AND (event_ts >= since) IS NOT FALSE AND (event_ts < until) IS NOT FALSE
    GROUP BY ALL
),
steps AS (
    SELECT lag(firmware_version) OVER device AS from_version, firmware_version AS to_version,
           lag(events) OVER device AS events_before,
           lag(critical_events) OVER device AS critical_before,
           events AS events_after, critical_events AS critical_after
    FROM counted
    WINDOW device AS (PARTITION BY device_id ORDER BY since NULLS FIRST)
    QUALIFY row_number() OVER device > 1
)
SELECT from_version, to_version, count(change) AS paired_changes,
       count(*) - count(change) AS unpaired_changes,
       sum(if(change IS NULL, 0, COLUMNS('before|after')))::BIGINT, avg(change) AS rate_change
FROM (SELECT *, critical_after / nullif(events_after, 0)
                - critical_before / nullif(events_before, 0) AS change
      FROM steps)
GROUP BY from_version, to_version
