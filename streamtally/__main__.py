"""Entry point of ``python -m streamtally``."""

from streamtally.cli import main

main()
