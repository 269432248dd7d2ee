"""Command-line interface to load, query and maintain a database, or run a built-in job."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docfacts.operators.plugins import Model
from docfacts.operators.retries import Retries
from docfacts.plans import maintenance, publishing, reporting
from docfacts.plans.database import FilingsDatabase
from docfacts.plans.ingestion import (
    ModelExtractor,
    RuleExtractor,
    ingest_new_urls,
    ingest_urls,
)
from docfacts.plans.knowledge_base import KnowledgeBase
from docfacts.presets.ai_risk import AI_RISK_RULES
from docfacts.queries import (
    analyses,
    audits,
    documents,
    knowledge,
    learning,
    loading,
    records,
    streams,
)
from docfacts.queries.common import read_rules
from docfacts.schemas import RISK_PAGE_CLASS
from docfacts.session import build_session
from docfacts.sources.inputs import INPUT_SCHEMAS
from docfacts.sources.json_records import print_json_array, write_json_records
from docfacts.sources.pdf import read_simple_pdf
from docfacts.sources.stores import FetcherStore, folder_store, web_fetcher


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``docfacts.queries``, keyed by name."""
    return {
        name: job
        for module in (
            documents,
            records,
            loading,
            analyses,
            audits,
            knowledge,
            learning,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_model(
    plugin: Model | Callable | None, options: argparse.Namespace
) -> Model | None:
    """Wrap a plain function in a ``Model`` with the CLI retry policy; return a ``Model`` or None unchanged."""
    return (
        Model.of(plugin, Retries(options.attempts, options.wait))
        if callable(plugin)
        else plugin
    )


def _header(line: str) -> tuple[str, str]:
    name, value = line.split(":", 1)
    return name.strip(), value.strip()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest filings from a list of URLs using keyword rules or a language model."""
    database = FilingsDatabase.create(spark, options.database)
    urls = spark.read.text(options.urls).toDF("file_url").filter("file_url <> ''")
    store = (
        folder_store(options.folder)
        if options.folder
        else FetcherStore(web_fetcher(dict(options.header)))
    )
    rules = read_rules(spark, options.rules) if options.rules else AI_RISK_RULES
    readers = options.pdf_reader, _build_model(options.ocr, options)
    if options.model:
        risk_page_spec = next(
            spec
            for spec in rules.classes + AI_RISK_RULES.classes
            if spec.name == RISK_PAGE_CLASS
        )
        extractor = ModelExtractor(
            _build_model(options.model, options), risk_page_spec, *readers
        )
    else:
        extractor = RuleExtractor(rules, *readers)
    ingest = ingest_new_urls if options.new_only else ingest_urls
    load = ingest(
        database,
        urls,
        replace(store, retries=Retries(options.attempts, options.wait)),
        extractor,
    )
    n_loaded = database.filings.read_load(load).count()
    n_quarantined = database.quarantine.read().count()
    print(f"{n_loaded} filings loaded; {n_quarantined} documents are in the quarantine")


def _read_tables(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    database = FilingsDatabase(spark, location)
    return database.filings.read(), database.mentions.read()


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the standard analyses."""
    _write_result(
        reporting.run_analysis(options.name, *_read_tables(spark, options.database)),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query against ai_risk_filings and ai_risks."""
    _write_result(
        reporting.run_sql(options.statement, *_read_tables(spark, options.database)),
        options,
    )


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill missing mentions, then remove exact duplicate rows from both tables."""
    database = FilingsDatabase(spark, options.database)
    maintenance.backfill_mentions(database)
    maintenance.deduplicate_tables(database)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a table and list the directories that become obsolete."""
    print(*maintenance.compact(spark, options.database, options.table), sep="\n")


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the current snapshot of both tables as plain Parquet for external readers."""
    publishing.publish(FilingsDatabase(spark, options.database), options.location)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build or update a knowledge base from a Parquet crawl log."""
    crawl_log = spark.read.schema(INPUT_SCHEMAS["crawled_pages"]).parquet(options.crawl)
    KnowledgeBase(spark, options.database).refresh(crawl_log, options.page_type)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    job = get_builtin_jobs()[options.job]
    if "model" in inspect.signature(job).parameters:
        if not options.model:
            raise SystemExit(f"{options.job} needs --model")
        job = partial(job, model=_build_model(options.model, options))
    _write_result(job(spark, options.data_dir), options)


def _write_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        write_json_records(result, options.output)
    else:
        print_json_array(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docfacts", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    plugin_kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
    ingest = add_command("ingest", _ingest, "database")
    ingest.add_argument(
        "urls", help="a text file, or a folder of them, with one URL per line"
    )
    ingest.add_argument(
        "--folder", help="read the URLs as file names in this folder or bucket"
    )
    ingest.add_argument(
        "--rules", help="a folder with page_class_specs and lexicon_terms"
    )
    ingest.add_argument(
        "--new-only", action="store_true", help="skip URLs that are loaded already"
    )
    ingest.add_argument(
        "--header",
        type=_header,
        action="append",
        default=[],
        help="NAME:VALUE for downloads",
    )
    ingest.add_argument(
        "--pdf-reader",
        **plugin_kwargs,
        default=read_simple_pdf,
        help="from bytes to the pages' texts",
    )
    ingest.add_argument(
        "--ocr",
        **plugin_kwargs,
        help="a Model or function from bytes to the pages' texts",
    )
    analyze = add_command("analyze", _analyze, "database")
    analyze.add_argument(
        "name",
        nargs="?",
        default=reporting.DEFAULT_ANALYSIS,
        help=", ".join(reporting.ANALYSES),
    )
    sql = add_command("sql", _sql, "database", "statement")
    add_command("maintain", _maintain, "database")
    add_command("compact", _compact, "database", "table")
    add_command("publish", _publish, "database", "location")
    refresh = add_command("refresh", _refresh, "database", "crawl")
    refresh.add_argument(
        "--page-type", help="only pages whose path starts with this segment"
    )
    run = add_command("run", _run)
    run.add_argument(
        "job", choices=get_builtin_jobs(), metavar="job", help="%(choices)s"
    )
    run.add_argument("data_dir")
    for cmd in (ingest, run):
        cmd.add_argument(
            "--model",
            **plugin_kwargs,
            help="a Model, or a function from one input to one output",
        )
        cmd.add_argument(
            "--attempts",
            type=int,
            default=Retries.attempts,
            help="calls before giving up",
        )
        cmd.add_argument(
            "--wait",
            type=float,
            default=Retries.first_wait,
            help="seconds before the first retry",
        )
    for cmd in (analyze, sql, run):
        cmd.add_argument(
            "--output", help="write JSON records to this new folder; else print them"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.action(spark or build_session(), options)
