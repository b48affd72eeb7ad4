"""Tests that the documentation stays in sync with the code."""

import re
import shlex
from pathlib import Path

from clickrank.cli import build_parser
from clickrank.plans.directory import named_queries

ROOT = Path(__file__).parent.parent


def test_all_named_queries_are_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "docs" / "queries.md").read_text(), re.M
    )
    assert documented_queries == list(named_queries())


def test_readme_commands_are_valid():
    text = (ROOT / "README.md").read_text().replace("\\\n", "")
    commands = re.findall(r"^python -m clickrank (.*--output.*)$", text, re.M)
    assert commands and all(
        build_parser().parse_args(shlex.split(command)).job for command in commands
    )
