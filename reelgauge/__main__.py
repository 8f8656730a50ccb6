"""Entry point for `python -m reelgauge` and for `spark-submit`."""

from reelgauge.cli import main

if __name__ == "__main__":
    main()
