"""CLI entry point for ``python -m rxlattice``."""

from rxlattice.cli import main

if __name__ == "__main__":
    main()
