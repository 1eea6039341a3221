"""Entry point for ``python -m bandcast`` and ``spark-submit``."""

from bandcast.cli import main

if __name__ == "__main__":
    main()
