"""Entry point for ``python -m hourbook`` and for ``spark-submit``."""

from hourbook.cli import main

if __name__ == "__main__":
    main()
