"""Entry point for ``python -m meterlake JOB DATA_DIR [options]`` and ``spark-submit``."""

from meterlake.cli import main

if __name__ == "__main__":
    main()
