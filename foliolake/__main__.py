"""Entry point for ``python -m foliolake`` and ``spark-submit``."""

from foliolake.cli import main

if __name__ == "__main__":
    main()
