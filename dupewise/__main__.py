"""Run one job from the command line (``spark-submit -m dupewise`` or ``python -m dupewise``).

    python -m dupewise list
    python -m dupewise run dedupe_delete_plan /data/catalog /data/out
    python -m dupewise run import_scan_csv /data/catalog /data/out

or bring drives into a catalog folder and keep them up to date:

    python -m dupewise create /data/catalog
    python -m dupewise index /mnt/drive /data/catalog
    python -m dupewise rescan /mnt/drive /data/catalog 1
    python -m dupewise hash-members /mnt/drive /data/catalog 1
    python -m dupewise import-files entries.csv members.csv /data/catalog
    python -m dupewise flat-index /mnt/drive index.csv /data/reports

``run`` uses the job's own writer when it has one (``run_<job>``: checked plans, imports that publish
the library row last, merges); otherwise it writes the job's DataFrame as a new version of
``<out>/<job>``. Nothing is overwritten.
"""

from __future__ import annotations

import argparse
import json
import sys

from dupewise.plans import approx, archives, dedupe, drives, exports, folders, maintenance, outcomes, predictor, recovery, reports, reviews, scans, texts
from dupewise.plans.versions import write_version
from dupewise.streaming import jobs as streaming

MODULES = [dedupe, reports, archives, scans, texts, outcomes, approx, exports, maintenance, predictor, folders, reviews, recovery, streaming]


# Commands over drives: help text, arguments, and the call that runs them.
DRIVE_COMMANDS = {
    "create": ("start an empty catalog", ["catalog"], lambda s, a: maintenance.create_catalog(s, a.catalog)),
    "index": ("add a folder tree as a new library", ["root", "catalog"],
              lambda s, a: drives.index_drive(s, a.root, a.catalog, a.catalog)),
    "rescan": ("bring a library up to date with its folder tree", ["root", "catalog", "library_id"],
               lambda s, a: drives.rescan_drive(s, a.root, a.catalog, a.catalog, int(a.library_id))),
    "hash-members": ("hash the members of a library's archives", ["root", "catalog", "library_id"],
                     lambda s, a: drives.record_member_hashes(s, a.root, a.catalog, a.catalog, int(a.library_id))),
    "import-files": ("add a library from two scanner CSV files", ["entries_csv", "members_csv", "catalog"],
                     lambda s, a: drives.import_library_files(s, a.entries_csv, a.members_csv, a.catalog, a.catalog)),
    "copies": ("find identical files of a folder tree that was never hashed", ["root", "reports"],
               lambda s, a: drives.staged_hashing(s, a.root, a.reports)),
    "shared-blocks": ("group the files of a folder tree that share large parts", ["root", "reports"],
                      lambda s, a: drives.shared_blocks(s, a.root, a.reports)),
    "flat-index": ("write one CSV file with a folder tree's files and archive members", ["root", "target", "reports"],
                   lambda s, a: drives.write_flat_index(s, a.root, a.target, a.reports)),
}


def _jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_argcount < 2 or code.co_varnames[:2] != ("spark", "data_dir"):
                continue
            found[name] = (mod, fn)
    return found


def _session(master: str | None, job: str):
    from pyspark.sql import SparkSession

    from dupewise.session import DEFAULT_CONF, build_session
    if master:
        return build_session(master)
    builder = SparkSession.builder.appName(f"dupewise-{job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dupewise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    commands = [run]
    for name, (text, arguments, _) in DRIVE_COMMANDS.items():
        commands.append(sub.add_parser(name, help=text))
        for argument in arguments:
            commands[-1].add_argument(argument)
    for command in commands:
        command.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(n for n in jobs if not n.startswith("run_")):
            print(name)
        return 0
    if args.command in DRIVE_COMMANDS:
        result = DRIVE_COMMANDS[args.command][2](_session(args.master, args.command), args)
        print(json.dumps({"job": args.command, "result": result}, default=str))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}")

    spark = _session(args.master, args.job)
    mod, fn = jobs[args.job]
    writer = getattr(mod, f"run_{args.job}", None)
    if writer is not None:
        result = writer(spark, args.data_dir, args.out_dir)
    else:
        result = write_version(fn(spark, args.data_dir), f"{args.out_dir.rstrip('/')}/{args.job}")
    print(json.dumps({"job": args.job, "result": result}, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
