"""The command line of the corpus jobs: ``python -m parcelcast.llm JOB DATA_DIR [--output-dir DIR]``."""

from parcelcast import cli
from parcelcast.llm import jobs

JOBS = (
    jobs.url_verdicts,
    jobs.language_predictions,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.quality_rule_verdicts,
    jobs.language_model_scores,
    jobs.document_fingerprints,
    jobs.near_duplicate_groups,
    jobs.source_mixture,
    jobs.packed_pieces,
)

if __name__ == "__main__":
    cli.main(jobs={job.__name__: job for job in JOBS})
