"""Run one shoplens job from the command line.

    python -m shoplens JOB TABLE_FOLDER --work-dir SHARED_FOLDER [--show N] [--master local[*]]
    python -m shoplens --list

``TABLE_FOLDER`` holds ``<table>.parquet`` for every input; ``SHARED_FOLDER``
is the folder checkpoints, streaming state and written tables go to (it
becomes ``spark.checkpoint.dir`` unless the cluster already names one).

The shop reports also take ``--condition FILE``, a JSON object with any of
start_date, end_date, start_age, end_age, professionals, cities, genders,
keywords, category_ids and page_flow; ``--task-id``, the name their rows are
stamped with (a new one for each run by default); and ``--jdbc-url``, a
relational database to write to instead of the catalog, with ``--jdbc-driver``
and ``--jdbc-user``.  Its password is taken from the environment variable
JDBC_PASSWORD.

The streaming jobs take ``--kafka-servers`` and ``--topic`` to read from, or
publish to, Kafka, and ``--run-dir``, the folder in which they keep what they
have done.  Called again, they go on where they stopped.
"""

from __future__ import annotations

import argparse
import inspect
import json
import os
import uuid

from shoplens.operators.conditions import Condition
from shoplens.plans import jobs, steps
from shoplens.session import build_session
from shoplens.streaming.sources import StreamSettings


def available() -> dict:
    found = {}
    for module in (jobs, steps):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name.removesuffix("_job")] = fn
    return found


def read_condition(path: str) -> Condition:
    """A report condition from a JSON file; lists may be left out."""
    with open(path, encoding="utf-8") as f:
        return Condition(**{k: tuple(v) if isinstance(v, list) else v for k, v in json.load(f).items()})


def job_settings(args: argparse.Namespace) -> dict:
    """Where a job reads and writes, by the names of its parameters; None where nothing was said."""
    login = {"driver": args.jdbc_driver, "user": args.jdbc_user, "password": os.environ.get("JDBC_PASSWORD")}
    streaming = args.kafka_servers or args.run_dir
    return {"jdbc_url": args.jdbc_url,
            "jdbc_properties": {k: v for k, v in login.items() if v} if args.jdbc_url else None,
            "settings": StreamSettings(args.kafka_servers, args.topic, root=args.run_dir) if streaming else None}


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--work-dir", help="shared folder for checkpoints and written tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--condition", help="JSON file with the condition of the reports")
    parser.add_argument("--task-id", help="name stamped on the report rows")
    parser.add_argument("--jdbc-url", help="database for the report tables")
    parser.add_argument("--jdbc-driver", help="class name of its driver")
    parser.add_argument("--jdbc-user", help="user name there")
    parser.add_argument("--kafka-servers", help="Kafka servers of the ad topic")
    parser.add_argument("--topic", default="ads_log", help="name of the ad topic there")
    parser.add_argument("--run-dir", help="folder that a streaming job goes on from")
    args = parser.parse_args()
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.job not in registry or not args.tables:
        parser.error("give a job from --list and the folder of tables")
    conf = {"spark.checkpoint.dir": args.work_dir} if args.work_dir else {}
    spark = build_session(master=args.master, conf=conf)
    settings = {"condition": args.condition and read_condition(args.condition),
                "task_id": args.task_id or uuid.uuid4().hex, **job_settings(args)}
    accepted = inspect.signature(registry[args.job]).parameters
    if unused := [k for k in ("condition", "jdbc_url", "settings") if settings[k] and k not in accepted]:
        parser.error(f"{args.job} takes no {', '.join(unused)}")
    result = registry[args.job](spark, args.tables, **{k: v for k, v in settings.items() if v and k in accepted})
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
