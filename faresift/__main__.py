"""Entry point for ``python -m faresift`` and for spark-submit."""

from faresift.cli import main

if __name__ == "__main__":
    main()
