"""Entry point for ``python -m faresift.llm`` and for spark-submit."""

import sys
from pathlib import Path

if __name__ == "__main__":
    # The script directory is first on sys.path, so its `secrets` would shadow the stdlib module.
    own_folder = Path(__file__).resolve().parent
    sys.path[:] = [
        folder for folder in sys.path if Path(folder).resolve() != own_folder
    ]

    from faresift.llm.cli import main

    main()
