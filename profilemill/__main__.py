"""CLI entry point for `python -m profilemill` and `spark-submit profilemill/__main__.py`."""

from profilemill.cli import main

if __name__ == "__main__":
    main()
