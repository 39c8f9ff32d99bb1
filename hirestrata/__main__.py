"""Entry point for `python -m hirestrata` and for spark-submit."""

from hirestrata.cli import main

if __name__ == "__main__":
    main()
