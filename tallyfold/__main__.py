"""Command-line entry point: ``python -m tallyfold --help``."""

from tallyfold.cli import main

if __name__ == "__main__":
    main()
