"""Command-line interface: each job is a subcommand, with its keyword-only parameters as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import posixpath
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from quayside import plans, streaming
from quayside.errors import QuaysideError
from quayside.operators.contracts import Contract
from quayside.plans.films import FILM_CONTRACT, FilmTable
from quayside.sources.csv_files import to_submission_table
from quayside.sources.csv_folder import CsvFolder
from quayside.sources.fetchers import FetchPolicy, http_get
from quayside.sources.paged_api import fetch_collections
from quayside.storage.submissions import SubmissionStore
from quayside.storage.tables import TableStore

logger = logging.getLogger("quayside")

Jobs = dict[str, Callable[..., DataFrame]]

# argparse settings by parameter type. Parameters of other types can only be passed from Python.
_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"nargs": "+", "type": int},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    Contract: {"type": Contract.from_json, "metavar": "JSON"},
}


def find_jobs() -> Jobs:
    """Discover all jobs, keyed by name. A job is a public function taking ``(spark, data_dir)``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return jobs_in(*modules)


def jobs_in(*modules: ModuleType) -> Jobs:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and _is_job(function)
    }


def fetch(
    spark: SparkSession,
    base_url: str,
    data_dir: str,
    *,
    endpoints: Sequence[str] = ("people", "planets"),
    max_in_flight: int = FetchPolicy.max_in_flight,
) -> DataFrame:
    """Fetch collections from a live API into the data directory's responses table."""
    start_urls = {name: f"{base_url.rstrip('/')}/{name}/" for name in endpoints}
    policy = FetchPolicy(max_in_flight=max_in_flight)
    responses_df = fetch_collections(spark, start_urls, http_get, policy)
    stored_df = TableStore(spark, data_dir).write("api_responses", responses_df)
    return stored_df.groupBy("endpoint", "fetched").count()


def submit(
    spark: SparkSession,
    table: str,
    key: str,
    root: str,
    *,
    submitter: str | None = None,
    contract: Contract = FILM_CONTRACT,
) -> DataFrame:
    """Validate a Parquet table or CSV file, publish it under a key and load it."""
    if table.lower().endswith(".csv"):
        folder, filename = posixpath.split(table)
        df = to_submission_table(
            CsvFolder(spark, folder or ".").records_of_key(filename), contract
        )
    else:
        df = spark.read.parquet(table)
    store = SubmissionStore(spark, root, contract)
    films = FilmTable(spark, root, contract)
    store.submit(df, key, submitter)
    films.load_published(store)
    return films.read_key(key)


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Run one of Quayside's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (
        jobs or {"fetch": fetch, "submit": submit, **find_jobs()}
    ).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", help="new folder for the result; else a preview is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name)
            elif parameter.annotation in _ARGPARSE_OPTIONS_BY_TYPE:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s" if parameter.default else None,
                    **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> int:
    """Run a job and return its exit code, which is 1 if the job rejects its input."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"quayside {job.__name__}").getOrCreate()
    try:
        result_df = job(spark, **options)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show()
    except (QuaysideError, SparkRuntimeException) as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _is_job(obj: object) -> bool:
    if not inspect.isfunction(obj) or obj.__name__.startswith("_"):
        return False
    spec = inspect.getfullargspec(obj)
    return (
        spec.args == ["spark", "data_dir"]
        and spec.annotations.get("return") is DataFrame
    )
