"""Entry point for `python -m ringdesk` and `spark-submit`."""

from ringdesk.cli import main

if __name__ == "__main__":
    main()
