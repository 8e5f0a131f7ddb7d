"""Run one job from the command line.

    python -m starmart --list
    python -m starmart top_users_by_level /data/input --show 5
    python -m starmart lake_star_build /data/input --output /data/out/fact --checkpoint-dir hdfs:///shared/ckpt

A job is any ``run_<name>`` function of the plan modules; it reads the input tables
from the given folder. The result is written as Parquet to ``--output`` or shown.
"""

from __future__ import annotations

import argparse
import sys

from starmart.plans import listeners, load_jobs, maintenance, music, music_reports, session_tables, star_jobs, travel, travel_reports

MODULES = (music, music_reports, session_tables, travel, star_jobs, load_jobs, listeners, maintenance, travel_reports)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding the input tables as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs, "
                                                 "when the cluster configuration names none")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.input:
        parser.error(f"unknown job {args.job!r} or missing input folder")
    from starmart.session import build_session
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"starmart-{args.job}", conf)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = available[args.job](spark, args.input)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
