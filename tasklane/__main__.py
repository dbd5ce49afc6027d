"""CLI entry point. Run `python -m tasklane`, or pass this file to spark-submit."""

from tasklane.cli import main

if __name__ == "__main__":
    main()
