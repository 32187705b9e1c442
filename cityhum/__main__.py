"""CLI entry point for `python -m cityhum` and `spark-submit`."""

from cityhum.cli import main

if __name__ == "__main__":
    main()
