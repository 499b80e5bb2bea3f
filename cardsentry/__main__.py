"""Entry point for `python -m cardsentry` and `spark-submit`."""

from cardsentry.cli import main

if __name__ == "__main__":
    main()
