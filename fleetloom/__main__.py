"""CLI entry point for ``python -m fleetloom``."""

from fleetloom.cli import main

if __name__ == "__main__":
    main()
