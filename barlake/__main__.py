"""Command line: run a batch job over landed tables, or start the streaming consumer.

    python -m barlake list
    python -m barlake run mutation_check /data/landed --out /data/results/mutation_check
    python -m barlake run volume_surge /data/landed --show 20
    python -m barlake stream --bootstrap broker:9092 --out s3://bucket/results
"""

from __future__ import annotations

import argparse
import inspect

from barlake.plans import current, history, messages, trades
from barlake.session import build_session

JOB_MODULES = (messages, current, trades, history)


def batch_jobs() -> dict:
    """Every batch job: public functions of the plan modules taking (spark, data_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith(("_", "write_")) \
                    and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="barlake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the landed tables (<name>.parquet)")
    run.add_argument("--out", help="write the result as Parquet here (replaced whole)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    stream = sub.add_parser("stream", help="run the four result queries on the bar topic")
    stream.add_argument("--bootstrap", required=True, help="Kafka bootstrap servers")
    stream.add_argument("--topic", default="md.bars.eod")
    stream.add_argument("--out", required=True, help="folder for result tables and checkpoints")
    stream.add_argument("--trigger", default="5 seconds")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(batch_jobs().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(app_name=f"barlake-{args.command}")
    if args.command == "run":
        result = batch_jobs()[args.job](spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        if args.show:
            result.show(args.show, truncate=False)
        if not args.out and not args.show:
            result.write.format("noop").mode("overwrite").save()
    else:
        from barlake.sources.topic import kafka_stream
        from barlake.streaming import jobs
        decoded = jobs.decoded_stream(kafka_stream(spark, args.bootstrap, args.topic))
        started = jobs.start_result_queries(decoded, args.out, interval=args.trigger)
        jobs.await_first_failure(started)


if __name__ == "__main__":
    main()
