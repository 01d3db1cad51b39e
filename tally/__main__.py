"""Command line: run a job over a folder of Parquet tables and store its result.

    python -m tally list
    python -m tally run top_female_teams --data /data/tables --out /out/report --format lines
    python -m tally clean --landing /landing/athletes --out /out/cleaned
    python -m tally ingest --landing /landing/athletes --out /tables/results
    python -m tally validate --landing /landing/athletes --noc /landing/noc.csv --out /out/valid --rejected /out/rejected
    python -m tally convert --landing /landing/titles.csv --out /out/documents --rejected /out/rejected
    python -m tally stream medals --landing /landing/athletes --table /tables/medals --progress /progress/medals

``run`` takes any ``<name>_job`` of the ``athletes``, ``catalogue``,
``quality`` or ``building_blocks`` modules and writes its result as
``parquet`` (default), ``csv`` (quoted, with a header), ``json`` (JSON Lines)
or ``lines`` (comma-joined, unquoted, in result order).  ``stream`` takes in all
Parquet files that have landed since its last run and stops; with ``--every`` it goes
on.  ``--checkpoint-dir`` names the shared folder for intermediate tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tally.plans import (athletes, building_blocks, catalogue, exports, forecast, history, measures, people, profile, quality,
                         result_lines, similarity)
from tally.session import build_session
from tally.sources.schemas import RAW_TITLE_EXPORT_SCHEMA
from tally.sources.sinks import write_csv_with_header, write_delimited_text, write_json_lines
from tally.streaming import incremental_load, medal_tally, results_log, title_documents, title_history

MODULES = (athletes, catalogue, forecast, history, measures, people, profile, quality, result_lines, similarity,
           building_blocks)

ATHLETE_STREAMS = {"medals": medal_tally.start_medal_tally_stream,
                   "cleaned": incremental_load.start_incremental_athlete_load,
                   "results": results_log.start_results_log_stream}
TITLE_STREAMS = {"titles": title_documents.start_title_documents_stream,
                 "title-history": title_history.start_title_history_stream}


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job"):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tally")
    parser.add_argument("--checkpoint-dir", help="folder shared by all executors")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "lines"])
    run.add_argument("--mode", default="errorifexists")
    clean = sub.add_parser("clean", help="clean landed athlete CSV files into quoted CSV")
    clean.add_argument("--landing", required=True)
    clean.add_argument("--out", required=True)
    for name, text in (("ingest", "landed athlete CSV files into a typed table by Games"),
                       ("validate", "split landed athlete rows into valid and rejected ones"),
                       ("convert", "catalogue CSV export to title documents")):
        command = sub.add_parser(name, help=text)
        command.add_argument("--landing", required=True)
        command.add_argument("--out", required=True)
        if name != "ingest":
            command.add_argument("--rejected", required=True)
        if name == "validate":
            command.add_argument("--noc", required=True, help="committee lookup as CSV with a header")
    stream = sub.add_parser("stream", help="keep a table up to date with landed files")
    stream.add_argument("kind", choices=sorted(ATHLETE_STREAMS) + sorted(TITLE_STREAMS))
    stream.add_argument("--landing", required=True)
    stream.add_argument("--table", required=True)
    stream.add_argument("--progress", required=True, help="folder that keeps the stream's progress")
    stream.add_argument("--rejected", help="table for export rows without a valid number")
    stream.add_argument("--every", help="go on, with a batch at this interval, such as '5 minutes'")
    args = parser.parse_args(argv)
    if args.command == "stream" and args.kind in TITLE_STREAMS and not args.rejected:
        parser.error("streams of titles need --rejected")

    if args.command == "list":
        for name in sorted(available_jobs()):
            print(name)
        return
    spark = build_session("tally")
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.command == "run":
        _run(spark, args)
    elif args.command == "clean":
        exports.clean_athlete_files(spark, args.landing, args.out)
    elif args.command == "ingest":
        quality.ingest_athlete_csv(spark, args.landing, args.out)
    elif args.command == "validate":
        exports.validate_athlete_files(spark, args.landing, args.noc, args.out, args.rejected)
    elif args.command == "convert":
        exports.catalogue_export_to_documents(spark, args.landing, args.out, args.rejected)
    else:
        _stream(spark, args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    timing = {"available_now": not args.every, "processing_time": args.every}
    if args.kind in ATHLETE_STREAMS:
        rows = medal_tally.landed_athlete_stream(spark, args.landing)
        query = ATHLETE_STREAMS[args.kind](rows, args.table, args.progress, **timing)
    else:
        rows = spark.readStream.schema(RAW_TITLE_EXPORT_SCHEMA).parquet(args.landing)
        query = TITLE_STREAMS[args.kind](rows, args.table, args.rejected, args.progress, **timing)
    query.awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    df = available_jobs()[args.job](spark, args.data)
    if args.format == "csv":
        write_csv_with_header(df, args.out, mode=args.mode)
    elif args.format == "json":
        write_json_lines(df, args.out, mode=args.mode)
    elif args.format == "lines":
        write_delimited_text(df, args.out, mode=args.mode)
    else:
        df.write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
