"""Entry point for ``python -m genelean`` and ``spark-submit``."""

from genelean.cli import main

raise SystemExit(main())
