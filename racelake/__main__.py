"""Entry point for ``python -m racelake`` and ``spark-submit``."""

from racelake.cli import main

if __name__ == "__main__":
    main()
