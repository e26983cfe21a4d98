"""CLI entry point for ``python -m flightmill`` and ``spark-submit``."""

from flightmill.cli import main

if __name__ == "__main__":
    main()
