"""Entry point for `python -m cardsieve` and for spark-submit."""

from cardsieve.cli import main

main()
