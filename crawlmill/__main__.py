"""Entry point for ``python -m crawlmill`` and for ``spark-submit``."""

from crawlmill.cli import main

if __name__ == "__main__":
    main()
