"""CLI entry point for corpus jobs. Run ``python -m dimwright.llm --help`` to list them."""

from dimwright.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
