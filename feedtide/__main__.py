"""CLI entry point. Run ``python -m feedtide`` or pass this file to spark-submit."""

from feedtide.cli import main

main()
