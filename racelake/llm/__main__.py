"""Run one ready-made corpus job, and show or save its result."""

import argparse

from racelake.llm import plans
from racelake.session import get_session

JOBS = {
    job.__name__: job
    for job in (
        plans.page_texts,
        plans.language_predictions,
        plans.quality_verdicts,
        plans.license_report,
        plans.near_duplicate_groups,
        plans.similar_document_groups,
        plans.benchmark_matches,
        plans.nearest_neighbours,
        plans.training_triplets,
        plans.bpe_round_trip,
        plans.packed_pieces,
        plans.shard_manifest,
        plans.token_file_manifest,
    )
}


def main() -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="racelake.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="the folder with the corpus tables as Parquet"
    )
    parser.add_argument(
        "--out",
        help="where shard_manifest keeps its maps, or token_file_manifest its files",
    )
    parser.add_argument(
        "--save",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args()
    job = JOBS[args.job]
    if args.out and job not in (plans.shard_manifest, plans.token_file_manifest):
        parser.error(f"{args.job} takes no --out. Use --save to store its result.")
    result = job(
        get_session(args.master),
        args.data,
        **({"out_dir": args.out} if args.out else {}),
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
