"""CLI entry point for `python -m speedmend` and `spark-submit`."""

from speedmend.cli import main

if __name__ == "__main__":
    main()
