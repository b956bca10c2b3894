"""Tests for stored attributes at and beyond the limits of Spark's JSON parser. All inputs are synthetic."""

from featureloom.plans.attributes import build_repair_report, with_repaired_attributes
from tests.builders import make_event, make_input_df
from tests.comparison import values

DEEPLY_NESTED_JSON = "[" * 1500 + "1e400" + "]" * 1500
LONG_KEY = "k" * 60_000
LONG_NUMBER = "7" * 5000
UNREADABLE_RESULT = ("unreadable", None, None, None)

# Case name -> (stored text, expected (form, repaired JSON, key count, note)).
CASES = {
    "deep": (
        f'{{"note": "é", "a": {DEEPLY_NESTED_JSON}}}',
        ("json", f'{{"a":{DEEPLY_NESTED_JSON},"note":"é"}}', 2, "é"),
    ),
    "long key": (
        f'{{"note": 1, "{LONG_KEY}": 1, "{LONG_KEY}": null}}',
        ("json", f'{{"{LONG_KEY}":null,"note":1}}', 2, None),
    ),
    "long key in a literal": (
        repr({LONG_KEY: [True, {}]}),
        ("literal", f'{{"{LONG_KEY}":[true,{{}}]}}', 1, None),
    ),
    "long number as note": (
        f'{{"note": {LONG_NUMBER}}}',
        ("json", f'{{"note":{LONG_NUMBER}}}', 1, None),
    ),
    "half a character": (r"{'a': '\ud800'}", ("literal", r'{"a":"\ud800"}', 1, None)),
    "deep and cut off": (f'{{"a": {DEEPLY_NESTED_JSON[:-1]}}}', UNREADABLE_RESULT),
    "deep with a constant": (
        f'{{"a": {DEEPLY_NESTED_JSON}, "b": NaN}}',
        UNREADABLE_RESULT,
    ),
    "deep but no object": (DEEPLY_NESTED_JSON, UNREADABLE_RESULT),
    "empty": ("", ("missing", None, None, None)),
}


def test_repair_preserves_objects_exceeding_json_parser_limits(spark):
    rows = [
        make_event(event_id=name, attributes_json=text)
        for name, (text, _) in CASES.items()
    ]
    report_df = build_repair_report(
        with_repaired_attributes(make_input_df(spark, "raw_events", rows))
    )
    actual = {
        name: tuple(fields) for name, *fields in values(report_df, *report_df.columns)
    }
    assert [
        name for name, (_, expected) in CASES.items() if actual[name] != expected
    ] == []
