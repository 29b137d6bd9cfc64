"""Entry point for ``python -m skyledger.llm`` and ``spark-submit``."""

from skyledger.llm.cli import main

if __name__ == "__main__":
    main()
