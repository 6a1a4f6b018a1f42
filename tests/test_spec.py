"""Specs: Python validation and the Spark request checks agree; paths follow key order."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st
from clickflow.schemas import KEYS
from clickflow.spec import SpecError, landing_folder, normalize, output_folder, spec_problem

FULL = {"brand": "souqly", "tracker": "t1", "channel": "android", "year": "2024", "month": "03", "day": "09"}


def test_paths_ignore_key_order():
    shuffled = list(reversed(list(FULL.items())))
    assert landing_folder(shuffled) == "souqly/t1/android/2024/03/09"
    assert output_folder(shuffled) == "brand=souqly/tracker=t1/channel=android/year=2024/month=03/day=09"


@pytest.mark.parametrize(
    "pairs, reason",
    [
        ([*FULL.items(), ("region", "x")], "unknown_key"),
        ([(k if k != "day" else "Day", v) for k, v in FULL.items()], "unknown_key"),
        ([*FULL.items(), ("day", "10")], "repeated_key"),
        (list(FULL.items())[:5], "missing_key"),
        ([*list(FULL.items())[:5], ("day", "..")], "bad_value"),
        ([*list(FULL.items())[:5], ("day", "0?")], "bad_value"),
        ([*list(FULL.items())[:5], ("day", "")], "bad_value"),
        ([*list(FULL.items())[:5], ("day", "a\\\\b")], "bad_value"),
        ([*list(FULL.items())[:5], ("day", " 9")], None),
    ],
)
def test_spec_problem(pairs, reason):
    assert spec_problem(pairs) == reason
    if reason:
        with pytest.raises(SpecError):
            normalize(pairs)


values = st.sampled_from(["09", "9", "", "..", "a/b", "x'y", 'q"', "*", "[x]", "{a}", "ok", " t1", "é"])
keys = st.sampled_from([*KEYS, "region", "Day"])
