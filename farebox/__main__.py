"""``python -m farebox <job> <tables_dir> [--out <folder>] [--show N]``: run one job."""

from farebox.jobs import main

if __name__ == "__main__":
    main()
