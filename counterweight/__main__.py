"""CLI entry point for ``python -m counterweight`` and ``spark-submit``."""

from counterweight.cli import main

if __name__ == "__main__":
    main()
