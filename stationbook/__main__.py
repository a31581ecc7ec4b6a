"""Entry point for ``python -m stationbook`` and ``spark-submit``."""

from stationbook.cli import main

if __name__ == "__main__":
    main()
