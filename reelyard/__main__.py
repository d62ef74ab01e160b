"""Entry point for running jobs with ``python -m reelyard`` or ``spark-submit``."""

from reelyard.cli import main

if __name__ == "__main__":
    main()
