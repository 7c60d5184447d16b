"""Query plans as text."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as text:
        rows.explain(mode)
    return text.getvalue()


def get_executed_plan(rows: DataFrame) -> str:
    """The plan as adaptive execution has left it."""
    rows.collect()
    return get_plan(rows).partition("== Initial Plan ==")[0]


def find_file_scans(table: str, *plans: str) -> list[str]:
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and table in line
    ]


def find_join_types(key: str, *plans: str) -> set[str]:
    """The kinds of join whose first key is the given column."""
    return {kind for plan in plans for kind in re.findall(rf"(\w+Join) \[{key}#", plan)}


def assert_scalable_plan(rows: DataFrame) -> None:
    """No join compares all pairs, and no row passes through Python."""
    plan = get_plan(rows)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan), plan
