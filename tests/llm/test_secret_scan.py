"""Tests for secret scanning. All credentials here are fake and grant no access."""

import math
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from classmill.llm.secret_scan import find_secrets, window_entropy
from tests.llm.corpus import DOC_SCHEMA

RANDOM_KEY = "q7Zp2Lx9Vb4Nw8Rk3Ty6Hs1Md5Gf0JcA"
HEX = "3f9a1c7e5b2d8046af13c9e7"

# Maps each input text to its expected (kind, matched substring) pairs.
CASES = {
    '\U0001f331 é PassWord\' = "hunter22" ok': [("assign", "PassWord' = \"hunter22")],
    "apikey:abcde, api_key:abcdef": [("assign", "api_key:abcdef")],
    "secret=token=abcdef": [("assign", "secret=token=abcdef")],
    "secret: token: abcdefgh": [],
    "to\u212aen=abcdefgh paſſwd=abcdefgh token\t=abcdefgh": [],
    f"AKIA{'A' * 16} AKIA{'A' * 15}": [("access", f"AKIA{'A' * 16}")],
    f"ü x{HEX}": [("entropy_base64", f"x{HEX}"), ("hex", HEX), ("entropy_hex", HEX)],
    f"{'0' * 23} {'0' * 24}": [("hex", "0" * 24)],
    f"{HEX.upper()[:22]}.": [("entropy_hex", HEX.upper()[:22])],
    f"ß Bearer {RANDOM_KEY}!": [("entropy_base64", RANDOM_KEY)],
    f"{'a_' * 200}{RANDOM_KEY}": [("entropy_base64", f"{'a_' * 200}{RANDOM_KEY}")],
    f"{'word ' * 300_000}{RANDOM_KEY}": [("entropy_base64", RANDOM_KEY)],
    f"sha512-{RANDOM_KEY} {RANDOM_KEY}EXAMPLE 3f9a1c7e-5b2d-4046-af13-c9e7d0b8a265": [],
    "TheQuickBrownFoxJumpsOverLazyDog /usr/lib64/python3/site-packages/jwt": [],
    "31415926535897932384": [],
    "": [],
    None: [],
}


def test_detects_expected_secret_spans(frame):
    actual = find_secrets(frame(DOC_SCHEMA, *enumerate(CASES))).collect()
    for _, text, spans in actual:
        assert [(kind, text[start:end]) for kind, start, end in spans] == CASES[text]
    assert len(actual) == len(CASES)


def test_allow_list_does_not_suppress_known_patterns(frame):
    result_df = find_secrets(
        frame(DOC_SCHEMA, (1, f"{HEX} {RANDOM_KEY}")), allow_list=[".*"]
    )
    assert result_df.first().secrets == [("hex", 0, 24)]


@given(st.lists(st.integers(0, 5), max_size=60), st.integers(1, 12))
def test_sliding_window_entropy_matches_brute_force(symbols, width):
    windows = (symbols[i : i + width] for i in range(len(symbols) - width + 1))
    distributions = (
        [count / width for count in Counter(window).values()] for window in windows
    )
    expected = [
        -sum(p * math.log2(p) for p in probabilities) for probabilities in distributions
    ]
    np.testing.assert_allclose(
        window_entropy(np.array(symbols), width), expected, atol=1e-8
    )
