"""CLI entry point for ``python -m mixfacts`` and ``spark-submit``."""

from mixfacts.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
