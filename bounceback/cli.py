"""Command-line interface: ``python -m bounceback JOB INPUT OUTPUT [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from bounceback.clinical.spec import StudySpec
from bounceback.models.spec import ModelSpec
from bounceback.plans import (
    classification,
    database,
    deployment,
    end_to_end,
    exploration,
    extraction,
    groups,
    preparation,
    regression,
    sensitivity,
    transfer,
)
from bounceback.session import start_session
from bounceback.sources.csv_files import CsvStyle
from bounceback.sources.schemas import SchemaError
from bounceback.sources.storage import OutputConflictError
from bounceback.streaming import bedside, deliveries, returns
from bounceback.streaming.batches import TriggerConfig

JOBS: dict[str, Callable[..., DataFrame]] = {
    "extract": extraction.run_extraction,
    "extract-point-in-time": extraction.run_point_in_time_extraction,
    "extract-named": database.run_named_extraction,
    "bucket": database.run_bucketing,
    "refresh": extraction.run_refresh,
    "sensitivity": sensitivity.run_sensitivity_study,
    "import-csv": deliveries.run_csv_import,
    "explore": exploration.run_exploration,
    "split": preparation.run_train_test_split,
    "balance": preparation.run_balanced_split,
    "classify": classification.run_classifier_study,
    "refit": classification.run_top_feature_refit,
    "early-stop": classification.run_early_stop_study,
    "rank-features": classification.run_long_booster_ranking,
    "regress": regression.run_regression,
    "predict-days": regression.run_days_forest,
    "adjust-rates": groups.run_risk_adjustment,
    "audit-groups": groups.run_subgroup_audit,
    "study": end_to_end.run_full_study,
    "score": end_to_end.run_risk_scoring,
    "score-at-discharge": end_to_end.run_discharge_model,
    "score-csv": end_to_end.run_csv_scoring,
    "validate-externally": transfer.run_external_validation,
    "calibrate": deployment.run_calibration,
    "worklist": deployment.run_worklist,
    "stream-acuity": bedside.run_acuity_stream,
    "stream-lace": bedside.run_lace_stream,
    "stream-comorbidities": bedside.run_comorbidity_stream,
    "stream-alerts": returns.run_alert_stream,
    "stream-ed-lookback": returns.run_ed_lookback_stream,
    "stream-extract": deliveries.run_extract_stream,
    "stream-scores": deliveries.run_scoring_stream,
}


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _parse_date_style(text: str) -> str:
    return CsvStyle(text).dates


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(filter(None, map(str.strip, text.split(","))))


# Help text for a job's input, keyed by parameter name.
_INPUTS = {
    "folder": "the folder that holds each table as <name>.parquet",
    "path": "the extract or feature table: Parquet, or the table that import-csv or refresh maintains",
    "csv_folder": "the folder in which CSV files are delivered",
    "sources": "the database that holds the warehouse's sixteen tables",
}
_OUTPUTS = {
    "output_folder": "the folder for this run's results; a rerun completes it",
    "target_table": "the table to publish, as database.table",
    "target_database": "the database for the bucketed warehouse; a rerun completes it",
}
# Fields exposed as CLI options, keyed by settings class. Defaults come from the job's signature.
_SETTINGS = {
    StudySpec: {
        "as_of": (
            _parse_date,
            "the day up to which the warehouse is complete, as 2020-01-15 or 'today'",
        ),
        "first_admission": (_parse_date, "the first admission day of the cohort"),
        "last_admission": (_parse_date, "the last admission day of the cohort"),
        "adult_age": (int, "the lowest age in the cohort"),
        "excluded_dispositions": (
            _parse_names,
            "the discharge dispositions left out, between commas; '' for none",
        ),
        "excluded_services": (
            _parse_names,
            "the hospital services left out, between commas; '' for none",
        ),
        "readmission_days": (int, "the days within which a return is a readmission"),
        "history_days": (int, "the days that the admission history looks back"),
        "ed_lookback_days": (
            int,
            "the days before a stay in which emergency visits count",
        ),
        "missed_visit_lookback_days": (
            int,
            "the days before a stay in which missed appointments count",
        ),
    },
    ModelSpec: {
        "seed": (int, "the seed of all draws and models"),
        "negatives": (
            int,
            "the negatives kept when balancing, if not as many as there are positives",
        ),
        "rounds": (int, "the most rounds of the booster"),
        "most_fit_rows": (
            int,
            "the most labelled stays that forests and the feature sweep learn from",
        ),
        "top_slots": (int, "the number of best slots that refitted models keep"),
    },
    TriggerConfig: {
        "files_per_batch": (int, "the most files in one micro-batch"),
        "interval": (
            str,
            "keep running and look for new files this often, such as '1 minute'",
        ),
    },
    database.BucketLayout: {
        "buckets": (int, "the number of buckets of each fact table")
    },
    CsvStyle: {
        "dates": (
            _parse_date_style,
            "the dates of the CSV export: 'short' for M/d/yy, or 'iso'",
        )
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bounceback", description="Hospital readmission analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        _, input_param, output_param, *settings_params = inspect.signature(
            job
        ).parameters.values()
        subparser.add_argument("input", help=_INPUTS[input_param.name])
        subparser.add_argument("output", help=_OUTPUTS[output_param.name])
        for param in settings_params:
            for field, (parse, help_text) in _SETTINGS[param.annotation].items():
                flag = f"--{field.replace('_', '-')}"
                default = getattr(param.default, field)
                subparser.add_argument(
                    flag,
                    type=parse,
                    default=default,
                    help=f"{help_text} (default: {default})",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the row count of its main result. No patient data is printed."""
    args = _build_parser().parse_args(argv)
    job, settings = JOBS[args.job], {}
    for name, param in inspect.signature(job).parameters.items():
        if param.annotation in _SETTINGS:
            options = _SETTINGS[param.annotation]
            settings[name] = replace(
                param.default, **{field: getattr(args, field) for field in options}
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bounceback").setLevel(logging.INFO)
    try:
        result = job(start_session(args.job), args.input, args.output, **settings)
    except (FileNotFoundError, SchemaError, OutputConflictError) as exc:
        raise SystemExit(f"{args.job}: {exc}") from exc
    print(f"{args.job}: {result.count()} rows; results are in {args.output}")
