"""Entry point for `python -m tarnhouse` and `spark-submit tarnhouse/__main__.py`."""

from tarnhouse.cli import main

if __name__ == "__main__":
    main()
