"""Entry point for ``python -m reelrank`` and for ``spark-submit``."""

from reelrank.cli import main

if __name__ == "__main__":
    main()
