"""Command-line entry point: ``python -m reelyard.llm JOB ...``"""

from reelyard.cli import main
from reelyard.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
