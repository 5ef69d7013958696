"""CLI entry point for `python -m stockflow` and `spark-submit stockflow/__main__.py`."""

from stockflow.cli import main

if __name__ == "__main__":
    main()
