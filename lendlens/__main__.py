"""Entry point for ``python -m lendlens`` and ``spark-submit``."""

from lendlens.cli import main

if __name__ == "__main__":
    main()
