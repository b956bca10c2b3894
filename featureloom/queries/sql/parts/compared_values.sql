struct_pack(
    clicks_1h,
    sessions_24h,
    purchase_value_24h := round_even(purchase_value_24h::DECIMAL(36, 10), 2)::DOUBLE,
    click_to_impression_ratio_24h :=
        round_even(click_to_impression_ratio_24h::DECIMAL(36, 10), 4)::DOUBLE,
    dominant_category,
    dominant_category_share := round_even(dominant_category_share::DECIMAL(36, 10), 4)::DOUBLE
)
