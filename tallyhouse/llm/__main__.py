"""Run a corpus job from the command line."""

from tallyhouse.cli import main
from tallyhouse.llm import jobs

JOBS = (
    jobs.page_text,
    jobs.document_quality,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.repeated_passages,
    jobs.benchmark_overlap,
    jobs.token_counts,
    jobs.source_mix,
    jobs.document_shards,
    jobs.chat_transcripts,
)

if __name__ == "__main__":
    main(available={job.__name__: job for job in JOBS})
