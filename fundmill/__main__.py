"""The entry point for ``python -m fundmill`` and ``spark-submit``."""

from fundmill.cli import main

if __name__ == "__main__":
    main()
