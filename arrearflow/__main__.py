"""CLI entry point for `python -m arrearflow` and `spark-submit`."""

from arrearflow.cli import main

if __name__ == "__main__":
    main()
