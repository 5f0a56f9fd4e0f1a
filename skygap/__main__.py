"""CLI entry point. Run with ``python -m skygap``, or pass this file to ``spark-submit``."""

from skygap.cli import main

if __name__ == "__main__":
    main()
