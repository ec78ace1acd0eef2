"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files clickweave.zip -m clickweave \\
        windowed.sliding_top_urls s3://bucket/tables s3://bucket/out/top_urls

    python -m clickweave windowed.url_view_count /data/tables /data/out/uvc \\
        --param size=60000

    python -m clickweave streaming.closed_window_counts_stream /data/landing \\
        /data/out/uvc --checkpoint /data/checkpoints/uvc --param delay_ms=43200000

The job is named as ``module.function`` under :mod:`clickweave.plans`; every
job there takes ``(spark, tables)`` where ``tables`` is the folder holding
the raw feeds as ``<name>.parquet``.  Stream jobs are named as
``streaming.function``, or ``streaming.late.late_url_count_stream``; they write to the output themselves and resume from
their checkpoint folder.  ``--param`` sets any other argument of a job.  The session must name shared storage
in ``spark.checkpoint.dir`` (jobs write intermediates and sink outputs below
it); ``--work`` sets it when the session has none.
"""

from __future__ import annotations

import argparse
import importlib
import json

from clickweave.session import build_session


def resolve(job: str):
    """The job function for ``module.function`` under :mod:`clickweave.plans`."""
    module, _, name = job.rpartition(".")
    if not module or not name:
        raise SystemExit(f"name the job as module.function, not {job!r}")
    try:
        mod = importlib.import_module(
            "clickweave.streaming.jobs" if module == "streaming"
            else f"clickweave.{module}" if module.startswith("streaming.") else f"clickweave.plans.{module}")
    except ModuleNotFoundError:
        raise SystemExit(f"no job module clickweave.plans.{module}") from None
    fn = getattr(mod, name, None)
    if not callable(fn):
        raise SystemExit(f"no job {name!r} in clickweave.plans.{module}")
    return fn


def parameter(text: str) -> tuple[str, object]:
    """``name=value``; a value that is JSON is read as such, any other is text."""
    name, equals, value = text.partition("=")
    if not equals or not name.isidentifier():
        raise argparse.ArgumentTypeError(f"give parameters as name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickweave", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function under clickweave.plans")
    parser.add_argument("tables", help="folder holding the raw feeds as <name>.parquet")
    parser.add_argument("output", help="folder the result is written to as Parquet")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--work", help="shared folder for spark.checkpoint.dir if unset")
    parser.add_argument("--mode", default="errorifexists",
                        help="save mode of the output (default: errorifexists)")
    parser.add_argument("--param", action="append", default=[], type=parameter, metavar="NAME=VALUE",
                        help="an argument of the job; may be given several times")
    parser.add_argument("--checkpoint", help="checkpoint folder of a stream job")
    args = parser.parse_args(argv)
    streaming = args.job.startswith("streaming.")
    if streaming and not args.checkpoint:
        raise SystemExit("a stream job needs --checkpoint <folder>")

    fn = resolve(args.job)
    spark = build_session(app=f"clickweave {args.job}", master=args.master)
    sc = spark.sparkContext
    if not (spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        if not args.work:
            raise SystemExit("spark.checkpoint.dir is unset; pass --work <shared folder>")
        spark.conf.set("spark.checkpoint.dir", args.work)
        sc.setCheckpointDir(args.work)
    params = dict(args.param)
    if streaming:
        fn(spark, args.tables, args.output, args.checkpoint, **params)
        return
    fn(spark, args.tables, **params).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
