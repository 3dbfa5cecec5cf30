"""Run one corpus job on a folder of Parquet tables: ``python -m tillhouse.llm JOB DATA OUT``."""

import argparse

from tillhouse.llm import jobs
from tillhouse.session import start_session

JOBS = {
    "languages": jobs.document_languages,
    "toxicity": jobs.toxicity_scores,
    "page-texts": jobs.page_texts,
    "line-dedup": jobs.documents_without_repeated_lines,
    "near-duplicates": jobs.near_duplicate_components,
    "neighbours": jobs.embedding_neighbours,
    "mix": jobs.source_mix,
    "pack": jobs.packed_documents,
}


def main(argv: list[str] | None = None) -> None:
    """Run the selected job and write its output to a new Parquet directory."""
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data", help="the folder of documents, labels, pages or embeddings"
    )
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](start_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
