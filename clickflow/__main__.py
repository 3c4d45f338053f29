"""CLI entry point for ``python -m clickflow`` and ``spark-submit``."""

from clickflow.cli import main

if __name__ == "__main__":
    main()
