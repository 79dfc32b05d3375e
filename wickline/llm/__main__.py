"""Command-line entry point for the corpus jobs: ``python -m wickline.llm <job> <data_dir> [options]``."""

import sys

from wickline.cli import main
from wickline.llm import queries

_ENTRY_POINTS = (
    queries.shuffled_shards,
    queries.deduplicated_archives,
    queries.near_duplicate_classes,
    queries.benchmark_overlap,
    queries.chat_windows,
    queries.personal_data_spans,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.packed_sequences,
    queries.secret_spans,
    queries.duplicate_components,
    queries.hard_negatives,
    queries.whitened_embeddings,
)

JOBS = {job.__name__: job for job in _ENTRY_POINTS}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
