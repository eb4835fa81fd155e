"""Entry point for ``python -m envspark`` and ``spark-submit``."""

from envspark.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
