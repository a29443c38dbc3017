"""CLI entry point for ``python -m creditloom`` and ``spark-submit``."""

from creditloom.cli import main

main()
