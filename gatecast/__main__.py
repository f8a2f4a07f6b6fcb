"""CLI entry point for ``python -m gatecast`` and ``spark-submit``."""

from gatecast.cli import main

if __name__ == "__main__":
    main()
