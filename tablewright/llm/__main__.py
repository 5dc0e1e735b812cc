"""CLI entry point for the corpus queries: ``python -m tablewright.llm list`` and ``... run QUERY``."""

from __future__ import annotations

from tablewright import llm
from tablewright.__main__ import main
from tablewright.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([llm]))
