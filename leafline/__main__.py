"""Entry point for ``python -m leafline`` and for ``spark-submit``."""

from leafline.cli import main

if __name__ == "__main__":
    main()
