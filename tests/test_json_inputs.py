"""Tests for parsing request payloads and run configurations. The malformed JSON is synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from classmill.operators.parameters import flatten_config
from classmill.operators.requests import with_parsed_records
from classmill.project import FLORA

# Maps each payload to the expected sepal lengths of its records, or None if it has no records.
PAYLOADS = {
    "{}": [None],
    ' \n{"other": [{}], "sepal_length": 5}\t': [5.0],
    '[{"sepal_length": -1.5e-3}, {}, {"sepal_length": 0.1}]': [-0.0015, None, 0.1],
    '{"sepal_length": 0.30000000000000004}': [0.30000000000000004],
    '{"sepal_length": 1%s}' % ("0" * 50): [1e50],
    '{"sepal_length": 1, "sepal_length": 2}': [2.0],
    '{"sepal_length": "5.1"}': [None],
    '{"sepal_length": "NaN"}': [None],
    '{"sepal_length": true}': [None],
    '{"sepal_length": [1]}': [None],
    '{"sepal_length": 1, "petal_width": {"a": 1}}': [1.0],
    '{"petal_width": {"a": 1, "a": 2}, "sepal_length": 2}': [2.0],
    '[{"sepal_length": {"a": 1, "a": 2}}, {"petal_width": "", "sepal_length": 3}]': [
        None,
        3.0,
    ],
    '[{"petal_width": [[1], {"sepal_length": 9}], "sepal_length": 4}, {}]': [4.0, None],
    '{"sepal_length": "Infinity"}': [None],
    '{"Sepal_Length": 1, "nested": {"sepal_length": 2}}': [None],
    "": None,
    "null": None,
    "17": None,
    '"{}"': None,
    "[]": None,
    "[{}, null]": None,
    "[{}, 1]": None,
    '[{}, ""]': None,
    "[[{}]]": None,
    "[{}, []]": None,
    "{},{}": None,
    "{} x": None,
    "[{}]]": None,
    '[{}], "extra": 1': None,
    '{}], "extra": [1': None,
    '1, "list": [{}]': None,
    '{"sepal_length": 1,}': None,
    "{'sepal_length': 1}": None,
    '{"sepal_length": NaN}': None,
    '{"sepal_length": 01}': None,
    '{"sepal_length": 4.2': None,
    None: None,
}


def test_payload_parsing(frame):
    parsed_df = with_parsed_records(frame("payload STRING", *zip(PAYLOADS)), FLORA)
    assert (
        dict(parsed_df.selectExpr("payload", "records.sepal_length").collect())
        == PAYLOADS
    )


@pytest.mark.parametrize(
    "config, expected",
    [
        (
            '{"a": {"B": {"c": 1.50}, "d": {}}, "e": 1E-3}',
            {"a.B.c": "1.50", "e": "1E-3"},
        ),
        (
            '{"on": true, "s": "\\u00e9\\"", "t": ""}',
            {"on": "True", "s": 'é"', "t": ""},
        ),
        (
            '{"l": [1.0, {"a b": false}, null, "x, y"]}',
            {"l": '[1.0,{"a b":false},null,"x, y"]'},
        ),
        ('{"a": {"b": 1}, "a.b": 2}', {"a.b": "2"}),
        ('{"a.b": 2, "a": {"b": null}}', {}),
        ('{"": {"": 1}}', {".": "1"}),
        ('{"half": "\\ud83c"}', {"half": "?"}),
        ('{"a":' * 900 + "1" + "}" * 900, {".".join("a" * 900): "1"}),
        ('{"a":' * 20_000 + "1" + "}" * 20_000, {".".join("a" * 20_000): "1"}),
        ('{"l":' + "[" * 1200 + "]" * 1200 + "}", {"l": "[" * 497 + "..."}),
        ('{"NaN]": "{\\"Inf\\\\", "l": [[], {}]}', {"NaN]": '{"Inf\\', "l": "[[],{}]"}),
        *(
            (invalid, {})
            for invalid in (None, "", "[1]", '{"a": 1', '{"a": NaN}', '{"a": 1} x')
        ),
        *(
            (invalid, {})
            for invalid in ('{"a": [1}]', '{"a": 1}}', '{"a": [] []}', '{"a": -[]}')
        ),
    ],
    ids=lambda value: repr(value)[:40],
)
def test_flatten_config(config, expected):
    assert flatten_config(config) == expected


@given(
    st.text(st.characters(codec="utf-8"), min_size=1, max_size=3), st.integers(495, 505)
)
def test_long_values_are_truncated_by_character_count(fragment, length):
    text = (fragment * length)[:length]
    value = flatten_config(json.dumps({"note": text}))["note"]
    assert value == (text if length <= 500 else text[:497] + "...")


JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('a"\\[{N', max_size=3),
    lambda children: st.lists(children)
    | st.dictionaries(st.text("a]", max_size=2), children),
    max_leaves=8,
)


@given(st.lists(JSON_VALUE_STRATEGY, max_size=3))
def test_lists_are_serialised_as_compact_json(items):
    value = flatten_config(json.dumps({"list": items}, indent=1))["list"]
    assert value[:497] == json.dumps(items, separators=",:")[:497]
