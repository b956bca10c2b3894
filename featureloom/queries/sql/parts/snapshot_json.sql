to_json(struct_pack(
    entity_id,
    as_of_ts := strftime(as_of_ts, '%Y-%m-%dT%H:%M:%S.%fZ'),
    feature_version, clicks_1h, sessions_24h, purchase_value_24h,
    last_active_ts := strftime(last_active_ts, '%Y-%m-%dT%H:%M:%S.%fZ'),
    click_to_impression_ratio_24h, dominant_category, dominant_category_share
))::VARCHAR
