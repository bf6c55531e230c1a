"""Command-line interface for corpus jobs: ``python -m atrium.llm <job> <data_dir> [options]``."""

from atrium.cli import main

if __name__ == "__main__":
    main(subjects=["llm"])
