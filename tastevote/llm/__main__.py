"""Run a corpus job from the command line: `python -m tastevote.llm <job> <data directory>`."""

import sys

from tastevote.cli import main
from tastevote.llm import queries

JOBS = (
    queries.check_quality_rules,
    queries.classify_quality,
    queries.detect_languages,
    queries.scan_secrets,
    queries.dedup_lines,
    queries.group_near_duplicates,
    queries.flag_benchmark_leaks,
    queries.mix_sources,
    queries.encode_documents,
    queries.archive_pages,
    queries.audit_sources,
    queries.compress_embeddings,
    queries.search_embeddings,
)

if __name__ == "__main__":
    sys.exit(main(offered={job.__name__: job for job in JOBS}))
