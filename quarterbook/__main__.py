"""CLI entry point for `python -m quarterbook`."""

from quarterbook.cli import main

main()
