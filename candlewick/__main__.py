"""Entry point for `python -m candlewick` and for `spark-submit`."""

from candlewick.cli import main

if __name__ == "__main__":
    main()
