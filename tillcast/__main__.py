"""Command-line entry point for the jobs, for ``spark-submit`` or ``python -m tillcast``.

Examples::

    python -m tillcast silver --sheets /data/bronze/sheet1 /data/bronze/sheet2 --out /data/silver
    python -m tillcast train --silver /data/silver/all --out /data/gold
    python -m tillcast daily --sheets /data/bronze/sheet1 /data/bronze/sheet2 \\
        --model /data/gold/models/production/RandomForest --out /data/daily
    python -m tillcast stream-silver --landing /landing/lines --state /state/silver --checkpoint /ckpt/silver

Every location is an argument; a cluster session should also name a shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging
import sys
from datetime import datetime, timezone

from .session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tillcast", description="Retail analytics and forecasting jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("silver", help="build both silver tables from bronze sheets")
    s.add_argument("--sheets", nargs="+", required=True)
    s.add_argument("--out", required=True)

    t = sub.add_parser("train", help="fit, select, compare, record and promote forecasters")
    t.add_argument("--silver", required=True, help="the silver all-lines table")
    t.add_argument("--out", required=True)
    t.add_argument("--experiment", default="daily_revenue_forecast")
    t.add_argument("--promote", default="RandomForest")

    d = sub.add_parser("daily", help="nightly run: features, drift check, scoring, actuals and log")
    d.add_argument("--sheets", nargs="+", required=True)
    d.add_argument("--model", required=True, help="saved production forecaster")
    d.add_argument("--out", required=True)
    d.add_argument("--profile", choices=["score", "train"], default="score")
    d.add_argument("--run-ts", help="ISO-8601 run time (default: now, UTC)")

    for name in ("stream-silver", "stream-daily"):
        st = sub.add_parser(name, help=f"run the {name[7:]} stream until the landing folder is drained")
        st.add_argument("--landing", required=True)
        st.add_argument("--state", required=True)
        st.add_argument("--checkpoint", required=True)
        st.add_argument("--continuous", action="store_true", help="keep running instead of draining once")

    m = sub.add_parser("stream-monitoring", help="keep the forecast monitoring row current")
    m.add_argument("--landing", required=True)
    m.add_argument("--actuals", required=True)
    m.add_argument("--state", required=True)
    m.add_argument("--checkpoint", required=True)
    m.add_argument("--continuous", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(f"tillcast-{args.command}")
    from .plans import jobs

    if args.command == "silver":
        jobs.build_silver_tables(spark, args.sheets, args.out)
    elif args.command == "train":
        out = args.out.rstrip("/")
        paths = jobs.TrainingPaths(f"{out}/features", f"{out}/test_predictions", f"{out}/leaderboard",
                                   f"{out}/runs", f"{out}/models", f"{out}/models/production/{args.promote}")
        jobs.training_run(spark, spark.read.parquet(args.silver), paths, experiment=args.experiment,
                          promote=args.promote).show(truncate=False)
    elif args.command == "daily":
        from .models.registry import load_model

        out = args.out.rstrip("/")
        paths = jobs.DailyRunPaths(f"{out}/features", f"{out}/predictions", f"{out}/actuals",
                                   f"{out}/prediction_log")
        run_ts = datetime.fromisoformat(args.run_ts) if args.run_ts else datetime.now(timezone.utc)
        jobs.daily_scoring_run(spark, args.sheets, load_model(args.model), paths, run_ts, profile=args.profile)
    else:
        from .streaming import lines, monitoring

        once = not args.continuous
        if args.command == "stream-silver":
            query = lines.start_silver_stream(spark, args.landing, args.state, args.checkpoint, available_now=once)
        elif args.command == "stream-daily":
            query = lines.start_daily_stream(spark, args.landing, args.state, args.checkpoint, available_now=once)
        else:
            query = monitoring.start_monitoring_stream(spark, args.landing, args.actuals, args.state,
                                                       args.checkpoint, available_now=once)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
