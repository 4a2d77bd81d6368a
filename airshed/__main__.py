"""Entry point for ``python -m airshed`` and ``spark-submit``."""

from airshed.cli import main

main()
