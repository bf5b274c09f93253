SELECT event_date, site_id,
       count(*) AS event_count,
       count(*) FILTER (arrived_at::DATE > event_date) AS after_day_end,
       median(epoch(arrived_at - event_ts)) AS median_delay_s,
       max(epoch(arrived_at - event_ts)) AS max_delay_s,
       max(arrived_at) AS complete_at
FROM repaired
GROUP BY ALL
