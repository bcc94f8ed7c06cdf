"""Command-line interface: ``python -m marginbook JOB DATA_DIR [options]``. Job parameters are exposed as options."""

import argparse
import dataclasses
import inspect
import logging
import re
import types
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginbook import settings
from marginbook.jobs import discover_jobs
from marginbook.session import build_session
from marginbook.sources.publishing import FORMAT_OPTIONS
from marginbook.sources.workspace import releasing_stages

# Help text for parameters shared across jobs. Job-specific parameters are documented in the job's docstring.
_SHARED_OPTION_HELP = {
    "period": "The month to report, as yyyymm.",
    "first_period": "First period, as yyyymm.",
    "last_period": "Last period, inclusive.",
    "source": "Keep this source only.",
    "merchant": "Keep this merchant only.",
    "measures": "The measures, by their exact names.",
    "requested": "The measures, however they are spelled.",
    "rate": "The withholding tax, as a share of the net fee.",
    "tolerance": "Amounts that differ by at most this much agree.",
    "output_dir": "Where the job publishes its tables; without it, a new folder in spark.checkpoint.dir.",
}

# Session settings that every job accepts as options.
_SETTING_OPTIONS = {
    settings.SPONSOR_TAX_IDS: ("--sponsor-tax-ids", "the tax ids of the sponsor"),
    settings.FIXED_PRODUCTS: (
        "--fixed-products",
        "TAX_ID=KEY for each legal entity that buys a single product",
    ),
    settings.ACQUIRER_BASIC: (
        "--acquirer-basic",
        "its basic product's family, variant and implying subproduct",
    ),
    settings.SUBSIDIARY_BASIC: (
        "--subsidiary-basic",
        "its basic product's family, variant and implying subproduct",
    ),
    settings.GENERIC_SUBPRODUCTS: (
        "--generic-subproducts",
        "the subproducts that stand for the product itself",
    ),
    settings.RENUMBERED_PRODUCTS: (
        "--renumbered-products",
        "RAW_KEY@PERIOD=VARIANT for each change of a variant",
    ),
    settings.ABSENT_MEASURES: (
        "--absent-measures",
        "names or patterns of measures that the tables may lack",
    ),
    settings.LOOSE_CODES: (
        "--loose-codes",
        "the code columns in which case and trailing spaces do not matter",
    ),
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one job, save or show its result, and clean up its staging tables."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("marginbook").setLevel(logging.INFO)
    spark = build_session(args.master)
    with releasing_stages(spark):
        result = run_job(spark, args)
        if args.save:
            result.write.save(args.save, args.format, **FORMAT_OPTIONS[args.format])
        else:
            result.show(args.rows, truncate=False, vertical=len(result.columns) > 20)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to the finance jobs and their session settings."""
    parser = argparse.ArgumentParser(
        prog="marginbook", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or discover_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder of the input tables, or catalog:SCHEMA"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not name one"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format",
            choices=FORMAT_OPTIONS,
            default="parquet",
            help="the format to save in",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show if the result is not saved",
        )
        for setting, (flag, help_text) in () if jobs else _SETTING_OPTIONS.items():
            subparser.add_argument(
                flag, dest=setting, nargs="*", metavar="ENTRY", help=help_text
            )
        for option in _iter_job_options(job):
            _add_option(subparser, *option)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply any session settings in the parsed arguments, then run the selected job."""
    arg_values = vars(args)
    for setting in _SETTING_OPTIONS:
        if arg_values.get(setting) is not None:
            spark.conf.set(setting, ",".join(arg_values[setting]))

    def resolve_value(parameter: inspect.Parameter) -> object:
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            return param_type(
                **{
                    field.name: arg_values[field.name]
                    for field in dataclasses.fields(param_type)
                }
            )
        return arg_values[parameter.name]

    options = {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(args.job)
    }
    return args.job(spark, args.data_dir, **options)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _iter_job_options(job: Callable) -> Iterator[tuple[str, object, object, str]]:
    """Yield the name, type, default and help text of each job parameter, expanding dataclasses into their fields."""
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.annotation):
            field_help = dict(
                re.findall(
                    r"^ +(\w+): (.*)",
                    inspect.getdoc(parameter.annotation),
                    re.MULTILINE,
                )
            )
            for field in dataclasses.fields(parameter.annotation):
                yield field.name, field.type, getattr(
                    parameter.default, field.name
                ), field_help[field.name]
        else:
            yield parameter.name, parameter.annotation, parameter.default, _SHARED_OPTION_HELP.get(
                parameter.name, ""
            )


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    kind: object,
    default: object,
    description: str,
) -> None:
    optional = isinstance(kind, types.UnionType)
    if optional:
        kind = typing.get_args(kind)[0]
    if kind is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(kind) is Sequence:
        kwargs = {"nargs": "*", "type": typing.get_args(kind)[0]}
    else:
        kwargs = {"type": partial(_read_value, kind, optional)}
    required = default is inspect.Parameter.empty
    help_text = (
        description if required else f"{description} Default: %(default)s".strip()
    )
    parser.add_argument(
        "--" + name.replace("_", "-"),
        default=default,
        required=required,
        help=help_text,
        **kwargs,
    )


def _read_value(kind: type, optional: bool, text: str) -> object:
    try:
        return None if optional and text == "None" else kind(text)
    except (ValueError, ArithmeticError):
        raise argparse.ArgumentTypeError(f"{text!r} is no {kind.__name__}") from None
