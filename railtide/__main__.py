"""Entry point for ``python -m railtide`` and ``spark-submit``."""

from railtide.cli import main

main()
