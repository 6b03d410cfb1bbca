"""Entry point for ``python -m tillscope`` and for ``spark-submit``."""

from tillscope.cli.main import main

if __name__ == "__main__":
    main()
