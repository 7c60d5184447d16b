import json
import shlex

import pytest

from martwright.catalog import QUERIES
from martwright.cli import main
from martwright.cli.arguments import build_parser
from martwright.jobs.definitions import RULE_MART
from tests.support.tables import at


def test_lists_every_query_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    "line",
    [
        "history",
        "table Rule_Mart --version 1",
        "sql x --version 1",
        "query lookback_coverage --version 1",
    ],
)
def test_rejects_time_travel_arguments(line, capsys):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(
            [
                *line.split(),
                "--deployment",
                "deployment.json",
                "--project-id",
                "org-1-marts-dev",
            ]
        )
    stderr = capsys.readouterr().err
    assert (
        "unrecognized arguments: --version" in stderr
        or "invalid choice: 'history'" in stderr
    )


def test_every_query_has_help(capsys):
    parser = build_parser()
    for args in ([], ["query"], *(["query", name] for name in QUERIES)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert capsys.readouterr().out.startswith("usage: martwright")
