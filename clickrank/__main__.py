"""Entry point for `python -m clickrank` and for `spark-submit`."""

from clickrank.cli import main

if __name__ == "__main__":
    main()
