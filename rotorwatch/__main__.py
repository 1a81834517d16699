"""CLI entry point for ``python -m rotorwatch`` and ``spark-submit``."""

from rotorwatch.cli import main

if __name__ == "__main__":
    main()
