WITH event_rows AS (${consume_events}) FROM (${current_snapshots})
