"""CLI entry point for `python -m moodstream` and `spark-submit`."""

from moodstream.cli import main

if __name__ == "__main__":
    main()
