"""CLI entry point for ``python -m uptake_atlas`` and ``spark-submit uptake_atlas/__main__.py``."""

from uptake_atlas.cli import main

if __name__ == "__main__":
    main()
