"""CLI entry point for ``python -m bounceback`` and ``spark-submit``."""

from bounceback.cli import main

if __name__ == "__main__":
    main()
