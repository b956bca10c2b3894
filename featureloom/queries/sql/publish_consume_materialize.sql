WITH event_rows AS (
    FROM (${flat_app_events})
    WHERE session_id IS NOT NULL AND page IS NOT NULL
        AND event_type IN ('page_view', 'click', 'add_to_cart', 'purchase')
    QUALIFY emit_seq = max(emit_seq) OVER (PARTITION BY event_id)
)
FROM (${current_snapshots})
