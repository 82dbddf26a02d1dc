"""The command line of the corpus jobs: ``python -m leafline.llm <job> <data_dir> [options]``."""

from leafline.cli import main
from leafline.llm import jobs

JOBS = (
    jobs.score_quality,
    jobs.archive_pages,
    jobs.filter_urls,
    jobs.mix_sources,
    jobs.group_similar_texts,
    jobs.store_token_ids,
    jobs.pack_documents,
    jobs.group_similar_embeddings,
    jobs.find_neighbours,
    jobs.find_licences,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
