"""Predictive maintenance for fleets of electric motors."""

import os
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from inspect import signature
from pkgutil import resolve_name

from rotorwatch.models.evaluation import train_with_report
from rotorwatch.models.gateway import release_gateway
from rotorwatch.models.training import prepare_examples, train_core
from rotorwatch.plans.catalog import JOBS
from rotorwatch.session import cluster_session
from rotorwatch.sources import kafka
from rotorwatch.sources.broker import Broker
from rotorwatch.sources.mqtt import MqttClient
from rotorwatch.sources.telemetry_table import HASH_BUCKETS, recreate_database
from rotorwatch.sources.text_files import read_text_folder
from rotorwatch.streaming.alerting import LATENESS_MS
from rotorwatch.streaming.monitor import Locations, run_monitoring

# Read the password from the environment, because arguments are visible in process lists and Spark's event log.
PASSWORD_ENV_VAR = "ROTORWATCH_BROKER_PASSWORD"


def _list_jobs(options: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    job_kwargs = {
        name: value
        for name in ("home", "lifetime_model")
        if (value := getattr(options, name))
    }
    for name in job_kwargs.keys() - signature(JOBS[options.job]).parameters.keys():
        raise SystemExit(f"{options.job} has no use for --{name.replace('_', '-')}")
    result = JOBS[options.job](
        cluster_session(options.job), options.tables, **job_kwargs
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _create_table(options: Namespace) -> None:
    """Drop and recreate the telemetry database and its empty table."""
    table = recreate_database(
        cluster_session(), options.database, options.folder, options.buckets
    )
    print(f"created {table.name} at {table.location}")


def _train_core(options: Namespace) -> None:
    """Train the streaming classifier on a folder of labelled text and save it."""
    if options.holdout:
        examples = prepare_examples(
            read_text_folder(cluster_session(), options.text),
            options.rejects,
            options.strict,
        )
        rates = train_with_report(examples, options.model, 1 - options.holdout).first()
        print(
            f"saved to {options.model}, with a hold-out error of {rates.test_error} (success {rates.test_success})"
        )
    else:
        forest = train_core(
            cluster_session(),
            options.text,
            options.model,
            options.rejects,
            options.strict,
        )
        print(f"saved a forest of {len(forest.node_no)} nodes to {options.model}")


def _train_gateway(options: Namespace) -> None:
    """Train the gateway classifier on a folder of labelled text, and print or publish it as PMML."""
    lines = read_text_folder(cluster_session(), options.text)
    publish = bool(options.outbox or options.kafka)
    release_gateway(
        lines,
        options.outbox,
        options.rejects,
        options.strict,
        options.print,
        publish,
        options.kafka,
    )


def _monitor(options: Namespace) -> None:
    """Continuously store readings and raise alerts from a live Kafka topic."""
    messages = kafka.read_messages(
        cluster_session("rotorwatch-monitor"), options.kafka, options.topic
    )
    locations = Locations.below(
        options.home,
        model=options.model,
        table=options.table,
        table_name=options.table_name,
    )
    broker = None
    if options.broker:
        client_factory = resolve_name(options.client) if options.client else MqttClient
        broker = Broker(
            client_factory,
            options.broker,
            options.user,
            os.environ.get(PASSWORD_ENV_VAR, ""),
        )
    run_monitoring(messages, locations, broker, lateness_ms=options.lateness_ms)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="rotorwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs)

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--tables", required=True, help="folder of the input tables")
    run.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    run.add_argument(
        "--home",
        help="folder for what the job keeps: tables, models, outbox, rejects, checkpoints",
    )
    run.add_argument(
        "--lifetime-model",
        help="folder of a learned model that replaces the fixed times to failure",
    )

    create = add_command("create-table", _create_table)
    create.add_argument("--database", required=True)
    create.add_argument("--folder", required=True, help="where the table's files go")
    create.add_argument("--buckets", type=int, default=HASH_BUCKETS)

    core = add_command("train-core", _train_core)
    gateway = add_command("train-gateway", _train_gateway)
    for train_parser in (core, gateway):
        train_parser.add_argument(
            "--text", required=True, help="folder of labelled text files"
        )
        train_parser.add_argument("--rejects", help="folder for the invalid lines")
        train_parser.add_argument(
            "--strict", action="store_true", help="fail on an invalid line"
        )
    core.add_argument(
        "--model", required=True, help="folder that scoring loads the model from"
    )
    core.add_argument(
        "--holdout",
        type=float,
        nargs="?",
        const=0.3,
        help="hold this share out and report the errors",
    )
    gateway.add_argument(
        "--print", action=BooleanOptionalAction, default=True, help="print the document"
    )
    gateway.add_argument(
        "--outbox", help="publish the document as a record in this folder"
    )
    gateway.add_argument(
        "--kafka", help="publish it to the model topic of these bootstrap servers"
    )

    monitor = add_command("monitor", _monitor)
    monitor.add_argument("--kafka", required=True, help="bootstrap servers")
    monitor.add_argument("--topic", default=kafka.INGEST_TOPIC)
    monitor.add_argument(
        "--home",
        required=True,
        help="folder for outbox, rejects, receipts and checkpoints",
    )
    monitor.add_argument("--model", help="model folder, if not <home>/model")
    monitor.add_argument(
        "--table", help="location of the telemetry table, if not <home>/table"
    )
    monitor.add_argument(
        "--table-name", help="name of the telemetry table in the catalog"
    )
    monitor.add_argument(
        "--lateness-ms",
        type=int,
        default=LATENESS_MS,
        help="how far partitions may lag each other",
    )
    monitor.add_argument(
        "--broker",
        help="address of the alert broker; without it, alerts stay in the outbox",
    )
    monitor.add_argument(
        "--client", help="module:callable that connects to the broker, if not by MQTT"
    )
    monitor.add_argument(
        "--user",
        default="",
        help=f"broker user; the password is read from ${PASSWORD_ENV_VAR}",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    options.action(options)
