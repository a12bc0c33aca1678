"""Entry point for ``python -m dimwright`` and spark-submit."""

from dimwright.cli import main

if __name__ == "__main__":
    main()
