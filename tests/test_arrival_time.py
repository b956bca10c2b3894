import random

from featureloom.plans import arrival_time
from featureloom.plans.arrival_time import compute_arrival_time_features
from tests.builders import noon_plus, make_event, make_input_df
from tests.comparison import assert_same_rows, records, values


def test_timeline_path_is_limited_to_hot_entities_and_matches_join_path(
    spark, folder, tiny_slices, monkeypatch
):
    rng = random.Random(1)
    event_rows = [
        make_event(
            rng.choice(["click", "page_view", "purchase"]),
            noon_plus(hours=hour + rng.choice([0, 0, -1, -24, -30, 2])),
            entity_id=entity_id,
            ingested_at=noon_plus(hours=hour),
            session_id=rng.choice([None, "", "a", "b"]),
            category=rng.choice([None, "", "books", "toys"]),
            price=rng.choice([None, 0.005, 19.99]),
        )
        for entity_id in ("guest", "ann", "bob")
        for hour in rng.choices(range(72), k=40)
    ]
    request_rows = [
        {
            "request_id": request_id,
            "entity_id": entity_id,
            "request_ts": noon_plus(hours=rng.randrange(-8, 80)),
        }
        for request_id, entity_id in enumerate(
            ["guest"] * 50 + ["ann", "bob", "unknown", None] * 12
        )
    ]
    events_df = make_input_df(spark, "raw_events", event_rows)
    requests_df = make_input_df(spark, "lookup_requests", request_rows)
    timeline_entities = set()
    original_stays = arrival_time._stays

    def spy_on_stays(df, *args):
        timeline_entities.update(values(df, "entity_id"))
        return original_stays(df, *args)

    monkeypatch.setattr(arrival_time, "_stays", spy_on_stays)
    baseline_rows = records(
        compute_arrival_time_features(requests_df, events_df, folder)
    )
    assert timeline_entities == {"guest"} and len(baseline_rows) == len(request_rows)
    for limit in (0, len(request_rows)):
        monkeypatch.setattr(arrival_time, "_MAX_JOINED_REQUESTS", limit)
        assert_same_rows(
            compute_arrival_time_features(requests_df, events_df, folder), baseline_rows
        )
