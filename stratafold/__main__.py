"""CLI entry point for `python -m stratafold` and `spark-submit stratafold/__main__.py`."""

from stratafold.cli import main

if __name__ == "__main__":
    main()
