"""Run one job over a folder of stored tables and write its result.

    spark-submit --py-files eventide.zip -m eventide JOB TABLES OUT [--format parquet|text|json]

``text`` writes the job's ``line`` (or ``value``) column as text lines; other
formats write every column. OUT must not exist yet. Streaming jobs write their own sinks below
``spark.checkpoint.dir`` and their final result to OUT.
"""

from __future__ import annotations

import argparse
import inspect

from eventide.plans import cart, clicks, fraud, greeter, relay, spend, taxi
from eventide.session import build_session
from eventide.streaming import jobs as streams


def _jobs() -> dict:
    found = {}
    for module in (spend, clicks, taxi, fraud, greeter, relay, cart):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    found[name] = fn
    for name in ("resumable_click_counts", "resumable_spend_report", "resumable_rides_and_fares",
                 "resumable_shopping_cart", "resumable_fraud_alerts", "long_rides_alerts_stream",
                 "hourly_tips_alerts_stream", "run_greeter", "run_spend_by_bucket"):
        found[name] = getattr(streams, name)
    return found


def main(argv=None) -> None:
    jobs = _jobs()
    p = argparse.ArgumentParser(prog="eventide")
    p.add_argument("job", choices=sorted(jobs))
    p.add_argument("tables")
    p.add_argument("out")
    p.add_argument("--format", default="parquet")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session(args.master)
    df = jobs[args.job](spark, args.tables)
    if args.format == "text":
        col = "line" if "line" in df.columns else "value"
        df.select(col).write.mode("errorifexists").text(args.out)
    else:
        df.write.mode("errorifexists").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
