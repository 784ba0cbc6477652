"""CLI entry point for ``python -m panelrates`` and ``spark-submit``."""

from panelrates.cli import main

if __name__ == "__main__":
    main()
