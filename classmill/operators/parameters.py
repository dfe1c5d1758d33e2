"""Flatten nested run configurations into parameters with dot-separated names.

Spark's JSON functions do not preserve number formatting or key order. Parameters need both, so each
document is parsed with Python's JSON decoder, in Arrow batches.
"""

from __future__ import annotations

import json
import re
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

MAX_VALUE_LENGTH = 500
ELLIPSIS = "..."


class _RawJsonToken(str):
    """A JSON number or punctuation token, preserved verbatim."""


_COMMA = _RawJsonToken(",")
# Valid JSON has no capital N or I outside strings, so excluding them rejects NaN and Infinity.
_UP_TO_BRACKET = re.compile(r'((?:[^"\[\]{}NI]++|"(?:[^"\\]++|\\.)*+")*+)([\[\]{}]|\Z)')


def flatten_config(config: str | None) -> dict[str, str]:
    """Flatten a JSON object into dotted keys and string values; return ``{}`` for any other input.

    Lists are not flattened. Duplicate keys keep the last value, nulls are then dropped, and long
    values are truncated to ``MAX_VALUE_LENGTH`` characters.
    """
    try:
        document = _parse_json(config or "")
    except ValueError:
        return {}
    params = {}
    stack = list(reversed(document)) if isinstance(document, tuple) else []
    while stack:
        name, value = stack.pop()
        if isinstance(value, tuple):
            stack.extend((f"{name}.{key}", child) for key, child in reversed(value))
        else:
            params[_replace_lone_surrogates(name)] = value
    return {
        name: _stringify(value) for name, value in params.items() if value is not None
    }


def with_parameters(runs: DataFrame) -> DataFrame:
    """Replace the ``config`` column with the flattened ``parameters`` map."""

    @pandas_udf("MAP<STRING, STRING>")
    def flatten(configs: pd.Series) -> pd.Series:
        return configs.map(flatten_config)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a downstream filter.
    return runs.withColumn("parameters", flatten.asNondeterministic()("config")).drop(
        "config"
    )


def _parse_json(text: str):
    """Parse JSON of any nesting depth, returning objects as tuples of key/value pairs.

    Python's decoder is recursive, so it is given one array or object at a time, innermost first,
    with NaN as a placeholder for each child that is already decoded.
    """
    decoded_children = deque()
    decoder = json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=_RawJsonToken,
        parse_float=_RawJsonToken,
        parse_constant=lambda _: decoded_children.popleft(),
    )

    def pop_and_decode() -> object:
        fragments, children = stack.pop()
        decoded_children.extend(children)
        return decoder.decode("".join(fragments))

    stack, offset = [([], [])], 0
    while match := _UP_TO_BRACKET.match(text, offset):
        (fragment, bracket), offset = match.groups(), match.end()
        stack[-1][0].append(fragment)
        if bracket in ("[", "{"):
            stack[-1][0].append(" NaN ")
            stack.append(([bracket], []))
        elif bracket and len(stack) > 1:
            stack[-1][0].append(bracket)
            value = pop_and_decode()
            stack[-1][1].append(value)
        elif not bracket and len(stack) == 1:
            return pop_and_decode()
        else:
            break
    raise ValueError("the text is not JSON")


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text.encode("utf-8", "replace").decode()


def _stringify(value) -> str:
    text = _replace_lone_surrogates(
        _to_compact_json(value) if isinstance(value, list) else str(value)
    )
    if len(text) > MAX_VALUE_LENGTH:
        return text[: MAX_VALUE_LENGTH - len(ELLIPSIS)] + ELLIPSIS
    return text


def _to_compact_json(value: list) -> str:
    fragments, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, tuple):
            tokens = [
                token
                for key, child in item
                for token in (_COMMA, key, _RawJsonToken(":"), child)
            ]
            stack += reversed([_RawJsonToken("{"), *tokens[1:], _RawJsonToken("}")])
        elif isinstance(item, list):
            tokens = [token for child in item for token in (_COMMA, child)]
            stack += reversed([_RawJsonToken("["), *tokens[1:], _RawJsonToken("]")])
        else:
            is_raw_token = isinstance(item, _RawJsonToken)
            fragments.append(
                item if is_raw_token else json.dumps(item, ensure_ascii=False)
            )
    return "".join(fragments)
