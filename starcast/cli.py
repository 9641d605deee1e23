"""Predict star ratings from raw files or stored tables, or run any other job by its name."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from importlib import import_module

from pyspark.sql import DataFrame

from starcast import plans
from starcast.operators.boosting import FULL_MODEL_SETTINGS, TreeSettings
from starcast.plans.evaluation import evaluate_files, evaluate_requests
from starcast.plans.prediction import format_report, predict_from_folder, score_file
from starcast.session import build_session
from starcast.sources.delivery import find_missing_fields
from starcast.sources.layouts import LAYOUTS, JsonLayout, Layout
from starcast.streaming import jobs as streaming_jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public job functions with signature ``(spark, data_dir, ...) -> DataFrame``."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, "starcast.plans.")
    )
    return {
        name: job
        for module in (*map(import_module, module_names), streaming_jobs)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(job).return_annotation is DataFrame
    }


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _validate_choices(provided: dict, choices: Sequence[str], label: str) -> None:
    for name in provided:
        if name not in choices:
            raise SystemExit(
                f"unknown {label} {name!r}; choose from {', '.join(choices) or 'none'}"
            )


def _apply_settings_overrides(
    base: TreeSettings, overrides: Sequence[tuple[str, str]]
) -> TreeSettings:
    field_types = {field.name: field.type for field in fields(TreeSettings)}
    _validate_choices(dict(overrides), list(field_types), "setting")
    return replace(
        base, **{name: field_types[name](value) for name, value in overrides}
    )


def _build_layouts(
    file_names: dict[str, str], json_keys: dict[str, str]
) -> dict[str, Layout]:
    json_layouts = [
        layout for layout in LAYOUTS.values() if isinstance(layout, JsonLayout)
    ]
    _validate_choices(file_names, list(LAYOUTS), "input")
    _validate_choices(
        json_keys,
        sorted({c for layout in json_layouts for c in layout.fields.names}),
        "field",
    )
    return {
        name: replace(
            layout,
            file_name=file_names.get(name, layout.file_name),
            **({"keys": json_keys} if layout in json_layouts else {}),
        )
        for name, layout in LAYOUTS.items()
    }


def _print_report(report_df: DataFrame) -> None:
    report = report_df.first()
    print(format_report(report))
    for issue in ("skipped", "mismatched", "unpaired"):
        if report[f"n_{issue}"]:
            print(f"lines {issue}: {report[f'n_{issue}']}")


def _predict(args: argparse.Namespace) -> None:
    spark = build_session()
    layouts = _build_layouts(dict(args.file), dict(args.key))
    settings = _apply_settings_overrides(FULL_MODEL_SETTINGS, args.set)
    predict_from_folder(
        spark, args.input, args.pairs, args.output, settings, layouts, args.loaded
    )
    if args.report:
        _print_report(evaluate_requests(spark, args.output, args.pairs))


def _check(args: argparse.Namespace) -> None:
    layouts = _build_layouts(dict(args.file), dict(args.key))
    if missing := find_missing_fields(build_session(), args.input, layouts):
        raise SystemExit(
            f"no line has {', '.join(missing)}; name other keys with --key"
        )


def _score(args: argparse.Namespace) -> None:
    score_file(build_session(), args.model, args.pairs, args.output, args.loaded)


def _evaluate(args: argparse.Namespace) -> None:
    _print_report(evaluate_files(build_session(), args.predictions, args.labels))


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    trigger = args.every and {"processingTime": args.every}
    cli_options = {
        "output": args.output,
        "saved": args.saved,
        "trigger": trigger,
        "settings": args.set,
    }
    cli_options |= {
        "state": args.state,
        "delivery_dir": args.delivery,
        "batch_bytes": args.batch_bytes,
    }
    options = {name: value for name, value in cli_options.items() if value}
    _validate_choices(options, list(parameters)[2:], f"option of {args.job}")
    if args.set:
        options["settings"] = _apply_settings_overrides(
            parameters["settings"].default, args.set
        )
    result_df = job(build_session(), args.data, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable, text: str, **positional_args: str):
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(action=action)
        for arg_name, arg_help in positional_args.items():
            subparser.add_argument(arg_name, help=arg_help)
        return subparser

    def add_key_value_option(
        subparser: argparse.ArgumentParser, flag: str, metavar: str, text: str
    ) -> None:
        options = {"action": "append", "default": [], "type": _assignment}
        subparser.add_argument(flag, metavar=metavar, help=text, **options)

    scoring_args = {
        "pairs": "CSV of pairs to score",
        "output": "folder for the CSV; it is replaced",
    }
    predict = add_command(
        "predict",
        _predict,
        "fit on raw files and score",
        input="folder",
        **scoring_args,
    )
    check = add_command(
        "check", _check, "fail if raw files lack a needed field", input="folder"
    )
    for subparser in (predict, check):
        add_key_value_option(
            subparser, "--file", "INPUT=NAME", "another file name for an input"
        )
        add_key_value_option(
            subparser, "--key", "FIELD=KEY", "another JSON key for a field"
        )
    predict.add_argument(
        "--report", action="store_true", help="judge by the stars in the pairs"
    )
    score = add_command(
        "score", _score, "score with a saved model", model="model store", **scoring_args
    )
    for subparser in (predict, score):
        subparser.add_argument(
            "--loaded", help="folder for the typed tables and quarantined lines"
        )

    add_command(
        "evaluate",
        _evaluate,
        "compare files line by line",
        predictions="CSV",
        labels="CSV",
    )
    add_command("jobs", _list_jobs, "list the jobs that can be run")
    run = add_command("run", _run, "run a job on the stored tables")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data", help="folder of the stored Parquet tables")
    run.add_argument("--output", help="folder for what the job saves")
    run.add_argument("--saved", help="saved model or embedding to use")
    run.add_argument(
        "--every", help='keep a stream running, with batches e.g. "1 minute" apart'
    )
    run.add_argument(
        "--batch-bytes", type=int, help="the most that a running stream reads at once"
    )
    run.add_argument(
        "--state", help="folder of the totals and profiles that deliveries build on"
    )
    run.add_argument(
        "--delivery", help="folder of the delivery, if it is not with the tables"
    )
    run.add_argument(
        "--result", help="new folder for the result as Parquet; else it is shown"
    )
    for subparser in (predict, run):
        add_key_value_option(
            subparser,
            "--set",
            "SETTING=VALUE",
            "change a tree setting, such as n_trees=50",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.action(args)
