"""Command-line interface for schedulers and operators. Run ``python -m martwright --help``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from martwright.catalog import QUERIES, get_query_summary
from martwright.cli.arguments import build_parser
from martwright.cli.commands import CommandContext


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command is None:
        print(
            *(f"{name}: {get_query_summary(query)}" for name, query in QUERIES.items()),
            sep="\n",
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    args.command(CommandContext.of(args))
