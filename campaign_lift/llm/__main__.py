"""Run a corpus job from the command line."""

from campaign_lift.cli import main
from campaign_lift.llm import jobs

JOBS = (
    jobs.page_languages,
    jobs.document_classes,
    jobs.embedding_components,
    jobs.benchmark_overlaps,
    jobs.secret_report,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.formatted_conversations,
    jobs.packed_pieces,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
