"""Entry point for `python -m fleetlife` and `spark-submit fleetlife/__main__.py`."""

from fleetlife.cli import main

if __name__ == "__main__":
    main()
