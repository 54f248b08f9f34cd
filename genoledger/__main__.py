"""Entry point for ``python -m genoledger`` and ``spark-submit``."""

from genoledger.cli import main

if __name__ == "__main__":
    main()
