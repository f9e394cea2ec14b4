"""The command-line entry point."""

from tastevote.cli import main

raise SystemExit(main())
