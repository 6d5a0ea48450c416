"""Command-line interface: `python -m wattloom JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from zoneinfo import ZoneInfo

from wattloom.market import ZONE
from wattloom.models.boosting import boosted_trees
from wattloom.models.forecaster import Settings
from wattloom.plans import (
    features,
    frames,
    ingest,
    linear,
    monitoring,
    production,
    quality,
    replay,
    reports,
    training,
    upkeep,
)
from wattloom.session import get_session
from wattloom.streaming import feeds, forecasts, prices
from wattloom.streaming.runner import Pace

# Scheduled jobs. All other jobs are called from Python.
JOBS = (
    upkeep.import_text_series,
    upkeep.validate_timestamps,
    ingest.backfill_windows,
    ingest.pending_ranges,
    ingest.indicator_response_audit,
    ingest.backfill_market,
    ingest.load_prices,
    ingest.load_demand,
    ingest.load_weather,
    ingest.top_up_prices,
    ingest.top_up_demand,
    quality.market_quality_report,
    quality.daily_coverage,
    quality.gap_ranges,
    frames.training_frame,
    features.feature_matrix,
    reports.tariff_mean_price,
    reports.ohlc_daily,
    reports.ohlc_weekly,
    reports.bar_profile,
    reports.box_stats,
    reports.dashboard_reports,
    reports.market_cube,
    linear.ridge_forecast,
    linear.ridge_backtest,
    training.retrain,
    training.backtest,
    training.feature_importances,
    production.forecast,
    production.daily_run,
    replay.replay_production,
    monitoring.stale_models,
    monitoring.forecast_log_audit,
    monitoring.forecast_metrics,
    monitoring.latest_forecasts,
    feeds.stream_indicator_load,
    feeds.stream_weather_revisions,
    feeds.stream_demand_hourly,
    feeds.stream_market_join,
    prices.stream_daily_candles,
    prices.stream_price_state,
    prices.stream_high_water_mark,
    prices.stream_forecast_errors,
    forecasts.stream_forecast,
)


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to the market time zone if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=ZoneInfo(ZONE))


# Each option is exposed only for jobs that have a parameter of the same name.
OPTIONS = {
    "out_dir": {
        "help": "folder for the tables and models that the job keeps; may be DATA_DIR itself"
    },
    "as_of": {
        "type": moment,
        "required": True,
        "help": "the time that counts as now, like 2024-12-30",
    },
    "first_day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first local day to replay",
    },
    "last_day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the last local day to replay",
    },
    "model_path": {"help": "a saved model to use instead of the latest registered one"},
    "strict": {"action": "store_true", "help": "fail on missing or unreadable times"},
    "year": {"type": int, "help": "the local year to cover"},
    "month": {"type": int, "help": "the local month to cover"},
    "country": {"help": "the country whose holidays count"},
    "x": {"help": "the calendar column to group by"},
    "y": {"help": "the measure to describe"},
    "gap": {"type": int, "help": "origins to withhold before each test block"},
    "lateness": {"help": "ignore readings that are later than this, like '60 days'"},
}
# Hyperparameters for training jobs: first for the overall forecaster, then for its boosted trees.
MODEL_OPTIONS = {
    "ridge_alpha": {"type": float, "help": "the penalty of the linear stage"},
    "inner_folds": {
        "type": int,
        "help": "the blocks of out-of-fold predictions that the trees learn from",
    },
}
TREE_OPTIONS = {
    "trees": {"type": int, "help": "the number of boosted trees"},
    "depth": {"type": int, "help": "the depth of each tree"},
    "step": {"type": float, "help": "the learning rate"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattloom", description="Run one job over the tables in a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", metavar="DATA_DIR", help="folder of the input tables"
        )
        command.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit does not name one"
        )
        parameters = inspect.signature(job).parameters
        job_options = {
            name: option for name, option in OPTIONS.items() if name in parameters
        }
        if "settings" in parameters:
            job_options |= MODEL_OPTIONS | TREE_OPTIONS
        for name, option in job_options.items():
            command.add_argument(
                f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **option
            )
        if "pace" in parameters:
            command.add_argument(
                "--files-per-batch",
                type=int,
                help="take at most this many new files at a time",
            )
            command.add_argument(
                "--interval",
                help="keep running and look for files this often, like '1 minute'",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)

    options, model_options, tree_options = (
        {name: value for name, value in vars(args).items() if name in option_group}
        for option_group in (OPTIONS, MODEL_OPTIONS, TREE_OPTIONS)
    )
    if model_options or tree_options:
        options["settings"] = Settings(
            regressor=partial(boosted_trees, **tree_options), **model_options
        )
    if "interval" in args:
        options["pace"] = Pace(args.files_per_batch, args.interval)
    result = args.job(get_session(args.master), args.data_dir, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)
