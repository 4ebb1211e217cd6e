"""Run one job over a folder of input tables and write its result as Parquet.

    python -m tagtrail JOB INPUT_FOLDER OUTPUT_PATH

or run the whole batch on plain text files and saved JSON pages, without prepared tables:

    python -m tagtrail --files LOG TAGS CITIES PAGES OUTPUT_PATH [--strict]

With --strict a malformed dictionary line stops the run. Set ``spark.checkpoint.dir`` to a shared
folder (for example with spark-submit ``--conf``); jobs write their intermediate tables and
checkpoints below it.
"""

from __future__ import annotations

import sys

from tagtrail import jobs
from tagtrail.plans.batch import BatchOutputs, keyword_batch_from_files
from tagtrail.session import build_session


def main(argv: list[str]) -> int:
    strict = "--strict" in argv
    argv = [a for a in argv if a != "--strict"]
    if len(argv) == 6 and argv[0] == "--files":
        *paths, output = argv[1:]
        keyword_batch_from_files(build_session("tagtrail-files"), *paths, BatchOutputs(output), strict)
        return 0
    if len(argv) != 3 or not hasattr(jobs, argv[0]):
        names = sorted(
            name
            for name, job in vars(jobs).items()
            if not name.startswith("_") and getattr(job, "__module__", "") == jobs.__name__
        )
        print(__doc__)
        print("jobs:", ", ".join(names))
        return 2
    job, folder, output = argv
    spark = build_session(f"tagtrail-{job}")
    getattr(jobs, job)(spark, folder).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
