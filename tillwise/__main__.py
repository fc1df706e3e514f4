"""Entry point for ``python -m tillwise`` and ``spark-submit``."""

from tillwise.cli import main

main()
