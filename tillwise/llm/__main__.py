"""Run a corpus job from the command line: ``python -m tillwise.llm JOB FOLDER``."""

from tillwise.cli import main
from tillwise.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
