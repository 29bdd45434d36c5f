"""Run one corpus job over a data folder and publish its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from uptake_atlas.llm.queries import JOBS
from uptake_atlas.session import build_session
from uptake_atlas.sinks.datasets import current_version, publish_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print its output path."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="uptake_atlas.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:25} {inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="folder of corpus tables")
    parser.add_argument(
        "out_dir", help="folder for the result, which goes under results/"
    )
    options = parser.parse_args(argv)

    spark = build_session()
    path = f"{options.out_dir}/results/{options.job}"
    publish_table(jobs[options.job](spark, options.data_dir), path)
    print(current_version(spark, path).path)


if __name__ == "__main__":
    main()
