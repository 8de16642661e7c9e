"""Check that the documentation lists exactly the available plans."""

import re
from pathlib import Path

from remitflow.plans.catalog import discover_plans


def test_documented_plans_match_catalog():
    text = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert set(re.findall(r"`(\w+)`", text)) == discover_plans().keys()
