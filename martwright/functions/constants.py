"""Lists that are part of a query, and binary search in them."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, data_type: str) -> Column:
    """An array literal. It travels as one JSON text, which the planner folds, and not as a node per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def count_bounds_at_most(value: Column, bounds: Sequence, bound_type: str) -> Column:
    """How many of the ``bounds``, integers or lists of them, are not greater than the value."""
    ordered = F.sort_array(array_literal(bounds, f"array<{bound_type}>"))
    strides = array_literal(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(found: Column, stride: Column) -> Column:
        return F.when(
            F.get(ordered, found + stride - 1) <= value, found + stride
        ).otherwise(found)

    return F.aggregate(strides, F.lit(0), advance)


def sql_string_literal(text: str) -> str:
    """The text as a SQL literal, with every character escaped that could mean something to the parser."""
    escaped = re.sub(r"[^\w -]", lambda match: f"\\U{ord(match[0]):08X}", text)
    return f"'{escaped}'"
