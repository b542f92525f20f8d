"""CLI entry point for `python -m brandreel` and `spark-submit`."""

from brandreel.cli import main

if __name__ == "__main__":
    main()
