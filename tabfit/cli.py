"""Command-line interface. See ``python -m tabfit --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabfit.ml.forest import (
    DEFAULT_SETTINGS,
    GRID_BINS,
    GRID_DEPTHS,
    ForestSettings,
    build_settings_grid,
)
from tabfit.ml.tuning import mean_auc
from tabfit.operators.cleaning import DEFAULT_MAX_NULL_FRACTION, Cleaning
from tabfit.operators.profile import profile_nulls
from tabfit.operators.splits import DEFAULT_TRAIN_FRACTION
from tabfit.plans.survival import (
    PREDICTION_FILE,
    TITANIC_HEADERS,
    SurvivalModel,
    train_and_predict,
)
from tabfit.queries.catalog import available_queries
from tabfit.sources.csv import Dialect, read_csv, write_csv


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active SparkSession, creating one if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabfit").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("tabfit").config("spark.ui.enabled", args.ui)
    args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    result = train_and_predict(
        spark,
        args.folder,
        args.schema,
        args.test_schema,
        grid=build_settings_grid(args.bins, args.depths, args.trees),
        dialect=_build_dialect(args),
        train_fraction=args.train_fraction,
        single_file=not args.many_files,
    )
    best_settings = result.classifier.settings
    print(f"Wrote {args.folder}/{PREDICTION_FILE} with {best_settings}")
    if result.scores:
        print(
            f"Mean area under ROC in cross-validation: {mean_auc(result.scores, best_settings)}"
        )


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = ForestSettings(args.bins, args.depth, args.trees)
    SurvivalModel.fit(_read_passengers(spark, args), settings).save(spark, args.model)


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    scored_df = SurvivalModel.load(spark, args.model).score(
        _read_passengers(spark, args)
    )
    write_csv(scored_df, args.output, single_file=not args.many_files)


def _run_nulls(spark: SparkSession, args: argparse.Namespace) -> None:
    df = _read_input(spark, args)
    profile_nulls(df).show(len(df.columns), truncate=False)


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    df = _read_input(spark, args)
    cleaning = Cleaning.fit(
        df, args.max_null_fraction, args.exempt, args.untouched, for_later_rows=False
    )
    write_csv(cleaning.apply(df), args.output, single_file=not args.many_files)
    print(f"Dropped as sparse: {', '.join(cleaning.dropped) or 'nothing'}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = available_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read_input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_csv(spark, args.csv, args.schema, _build_dialect(args))


def _build_dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(args.multi_line, not args.plain_numbers, args.dates_and_flags)


def _read_passengers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _read_input(spark, args).withColumnsRenamed(TITANIC_HEADERS)


def _build_parser() -> argparse.ArgumentParser:
    read_options = argparse.ArgumentParser(add_help=False)
    read_options.add_argument(
        "--schema", help="column names and types as DDL; inferred by default"
    )
    for option, help_text in {
        "--multi-line": "the files are undamaged, and quoted fields may span lines",
        "--plain-numbers": "infer text for columns with exponents, NaN or Infinity",
        "--dates-and-flags": "infer dates, timestamps and booleans too",
    }.items():
        read_options.add_argument(option, action="store_true", help=help_text)
    write_options = argparse.ArgumentParser(add_help=False)
    write_options.add_argument(
        "--many-files", action="store_true", help="write one file per task"
    )

    parser = argparse.ArgumentParser(
        "tabfit", description="Clean tables and predict survival."
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page during the run"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    predict = add_command(
        "predict",
        _run_predict,
        "tune a forest and write predictions",
        read_options,
        write_options,
    )
    predict.add_argument("folder", help="holds train.csv and, optionally, test.csv")
    predict.add_argument("--test-schema", help="DDL for test.csv; --schema by default")
    predict.add_argument("--bins", type=int, nargs="+", default=GRID_BINS)
    predict.add_argument("--depths", type=int, nargs="+", default=GRID_DEPTHS)
    predict.add_argument("--trees", type=int, default=DEFAULT_SETTINGS.num_trees)
    predict.add_argument(
        "--train-fraction",
        type=float,
        default=DEFAULT_TRAIN_FRACTION,
        help="the share of rows to learn from when there is no test.csv",
    )

    train = add_command("train", _run_train, "fit one forest and save it", read_options)
    train.add_argument("csv", help="labelled passengers")
    train.add_argument("model", help="a new folder for the model")
    train.add_argument("--bins", type=int, default=DEFAULT_SETTINGS.max_bins)
    train.add_argument("--depth", type=int, default=DEFAULT_SETTINGS.max_depth)
    train.add_argument("--trees", type=int, default=DEFAULT_SETTINGS.num_trees)

    score = add_command(
        "score",
        _run_score,
        "score passengers with a saved model",
        read_options,
        write_options,
    )
    score.add_argument("csv", help="the passengers to score")
    score.add_argument("model", help="a folder that 'train' wrote")
    score.add_argument("output", help="the CSV folder to write or replace")

    nulls = add_command(
        "nulls", _run_nulls, "count the missing values of any table", read_options
    )
    nulls.add_argument("csv")

    clean = add_command(
        "clean",
        _run_clean,
        "drop sparse columns and fill gaps",
        read_options,
        write_options,
    )
    clean.add_argument("csv")
    clean.add_argument("output", help="the CSV folder to write or replace")
    clean.add_argument(
        "--max-null-fraction", type=float, default=DEFAULT_MAX_NULL_FRACTION
    )
    clean.add_argument(
        "--exempt", nargs="+", default=(), help="columns that are never dropped"
    )
    clean.add_argument(
        "--untouched", nargs="+", default=(), help="columns left as they are"
    )

    query = add_command(
        "query", _run_query, "run a ready-made query over the passenger tables"
    )
    query_subparsers = query.add_subparsers(dest="name", required=True, metavar="name")
    for name, query_fn in available_queries().items():
        query_parser = query_subparsers.add_parser(
            name, help=query_fn.__doc__, description=query_fn.__doc__
        )
        query_parser.add_argument(
            "data_dir", help="holds one <table>.parquet per table"
        )
        query_parser.add_argument(
            "--output", help="a new Parquet folder; without it, some rows are shown"
        )
    return parser
