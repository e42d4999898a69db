"""Run one of the study's jobs, or list them all when called without arguments."""

import argparse
import inspect
from collections.abc import Sequence

from brinelab.catalog import JOBS
from brinelab.models.batched_forest import BatchedForestSpec
from brinelab.models.mllib_forest import MllibForestSpec
from brinelab.session import build_session
from brinelab.sources.files import Outputs

ENGINES = {"mllib": MllibForestSpec, "batched": BatchedForestSpec}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and save its result as the table ``results/<job>``."""
    parser = argparse.ArgumentParser(prog="brinelab", description=__doc__)
    parser.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", nargs="?", help="the folder of input tables")
    parser.add_argument("out_dir", nargs="?", help="the folder for the job's outputs")
    parser.add_argument(
        "--cores",
        type=int,
        help="run locally on this many cores; leave out under spark-submit",
    )
    parser.add_argument(
        "--parameters",
        dest="parameters_path",
        help="a JSON file with the tuned forest's settings",
    )
    parser.add_argument(
        "--workers", type=int, help="the fewest tasks that share a network's fit"
    )
    parser.add_argument("--engine", choices=ENGINES, help="how forests are grown")
    parser.add_argument(
        "--database", help="the catalog database in which to publish datasets"
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    if args.out_dir is None:
        parser.error("a job needs data_dir and out_dir")
    if args.parameters_path and "parameters_path" not in job_params:
        parser.error(f"{args.job} doesn't use the tuned forest")

    spark = build_session(args.cores)
    options = vars(args) | {"engine": ENGINES.get(args.engine)}
    result = job(
        spark,
        **{
            name: value
            for name, value in options.items()
            if name in job_params and value is not None
        },
    )
    Outputs(spark, args.out_dir).table(f"results/{args.job}", result).show()


if __name__ == "__main__":
    main()
