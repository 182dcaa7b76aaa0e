"""Entry point for ``python -m branchbook``."""

from branchbook.cli import main

if __name__ == "__main__":
    main()
