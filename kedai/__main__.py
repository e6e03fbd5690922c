"""Run one named job: ``python -m kedai JOB ROOT OUT`` writes its result as Parquet to OUT.

``python -m kedai --list`` prints the job names.
"""

from __future__ import annotations

import sys

from kedai.plans.registry import JOBS
from kedai.session import build_session


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    name, root, out = argv
    spark = build_session()
    JOBS[name](spark, root).write.mode("overwrite").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
