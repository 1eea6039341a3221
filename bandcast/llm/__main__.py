"""Command line: ``python -m bandcast.llm <job> --data <folder> [--result <folder>]``."""

from bandcast import cli
from bandcast.llm import jobs

LLM_JOBS = (
    jobs.document_shards,
    jobs.document_quality,
    jobs.repeated_passages,
    jobs.nearest_vectors,
    jobs.archived_pages,
    jobs.packed_documents,
    jobs.near_duplicate_groups,
    jobs.toxicity_scores,
    jobs.token_round_trip,
)

if __name__ == "__main__":
    cli.main(offered={job.__name__: job for job in LLM_JOBS})
