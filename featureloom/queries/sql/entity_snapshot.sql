FROM (${latest_snapshots}) WHERE entity_id = 'guest'
