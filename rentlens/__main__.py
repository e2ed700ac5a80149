"""Entry point for ``python -m rentlens`` and ``spark-submit``."""

from rentlens.cli import main

if __name__ == "__main__":
    main()
