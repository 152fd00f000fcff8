"""CLI entry point for ``python -m marketlake`` and spark-submit."""

from marketlake.cli import main

raise SystemExit(main())
