"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matchcast.models.registry import ModelRegistry
from matchcast.models.specs import MAX_BINS, MODEL_SPECS, RELEASE_VERSION, ModelSpec
from matchcast.operators.evaluation import all_passed
from matchcast.operators.extraction import enrich_matches
from matchcast.operators.scoring import MARKET_MODELS
from matchcast.plans import (
    end_to_end,
    extraction,
    preparation,
    release,
    serving,
    training,
)
from matchcast.plans.player_market import price_open_matches, run_player_market
from matchcast.session import build_session
from matchcast.sources import landing
from matchcast.sources.inventory import write_inventory
from matchcast.sources.prepared import FeatureStore, PreparedSets
from matchcast.sources.tables import (
    read_match_data,
    read_player_data,
    read_table,
    stream_table,
)
from matchcast.streaming import clicks, features, predictions

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], int | None]

MAX_DISPLAY_ROWS = 200
FEED_STREAMS = {
    "all": predictions.FeedPredictions,
    "latest": predictions.LatestPredictions,
    "active": predictions.ActiveFixtures,
}

_PATH_ARGUMENTS = {
    "tables": "folder of the Parquet tables",
    "data": "data folder with source/ and features/, loose or packed as *.parquet",
    "features": "folder of the feature CSV files",
    "reports": "folder for the lists of skipped inputs",
    "sets": "folder of the train and holdout sets",
    "scalers": "folder of the scalers",
    "store": "folder of the feature store",
    "registry": "folder of the stored models",
    "release": "folder of the exported models",
    "deployed": "a release folder, or a table of linear terms named *.parquet",
    "output": "folder for the job's outputs",
}
_OPTIONS = {
    "force": {"action": "store_true", "help": "rebuild finished contexts too"},
    "inventory": {
        "help": "table of the loose data folder's files, in place of listing it"
    },
    "training-only": {
        "action": "store_true",
        "help": "skip extraction and preparation",
    },
    "medians-from-train": {
        "action": "store_true",
        "help": "keep the holdout out of the medians",
    },
    "no-tuning": {
        "action": "store_true",
        "help": "use only the first setting of each grid",
    },
    "models": {
        "nargs": "+",
        "choices": MODEL_SPECS,
        "default": MODEL_SPECS,
        "help": "only these",
    },
    "markets": {
        "nargs": "+",
        "choices": MARKET_MODELS,
        "default": MARKET_MODELS,
        "help": "only these",
    },
    "max-bins": {
        "type": int,
        "default": MAX_BINS,
        "help": "most ranges that trees cut a feature into",
    },
    "no-overlap": {
        "action": "store_true",
        "help": "begin a tree only when the last is finished",
    },
    "progress": {
        "help": "folder for the trees so far, from which a stopped training goes on"
    },
    "version": {
        "default": RELEASE_VERSION,
        "help": "version that the release is known by",
    },
    "keep": {
        "choices": FEED_STREAMS,
        "default": "all",
        "help": "which predictions to keep",
    },
    "interval": {"help": "keep running with this trigger, such as '2 minutes'"},
}
_TRAINING_OPTIONS = ("models", "no-tuning", "max-bins", "no-overlap", "progress")
_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that accepts the given path arguments and options.

    Paths written as ``a|b`` are mutually exclusive, and exactly one is required.
    """

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_extraction_totals(contexts_df: DataFrame) -> None:
    _show(contexts_df.sort("source_context"))
    _show(extraction.extracted_totals(contexts_df))


def _load_prepared_sets(spark: SparkSession, args: Namespace) -> PreparedSets:
    return PreparedSets(spark, args.sets, args.scalers)


def _get_model_specs(args: Namespace) -> list[ModelSpec]:
    specs = (
        MODEL_SPECS[m].with_growth(args.max_bins, not args.no_overlap)
        for m in args.models
    )
    return [spec.without_tuning() if args.no_tuning else spec for spec in specs]


@command("data", "output")
def unpack(spark: SparkSession, args: Namespace) -> None:
    """Restore a packed data folder as loose files."""
    landing.unpack(landing.read_landing(spark, args.data), args.output)


@command("data", "output")
def list_files(spark: SparkSession, args: Namespace) -> None:
    """List a loose data folder once, as an inventory for later commands."""
    _show(
        write_inventory(spark, args.data, args.output).selectExpr(
            "count(*)", "sum(size)"
        )
    )


@command("data", "reports", "inventory")
def audit(spark: SparkSession, args: Namespace) -> None:
    """Check every file of a data folder and quarantine the unreadable ones."""
    landing_df = landing.read_landing(spark, args.data, args.inventory)
    audit_df = extraction.audit_landed_files(landing_df, args.reports)
    _show(audit_df.groupBy("kind", "status").count().sort("kind", "status"))


@command("tables", "features", "reports", "force")
def extract(spark: SparkSession, args: Namespace) -> None:
    """Write feature files from the tables of competitions, matches and events."""
    inputs = read_match_data(spark, args.tables)
    contexts_df = extraction.extract_feature_files(
        *inputs, args.features, args.reports, args.force
    )
    _show_extraction_totals(contexts_df)


@command("data", "features", "reports", "force", "inventory")
def extract_documents(spark: SparkSession, args: Namespace) -> None:
    """Write the missing feature files from a data folder's JSON documents."""
    landing_df = landing.read_landing(spark, args.data, args.inventory)
    contexts_df = extraction.extract_from_documents(
        landing_df, args.features, args.reports, args.force
    )
    _show_extraction_totals(contexts_df)


@command("features", "sets", "scalers", "medians-from-train")
def prepare(spark: SparkSession, args: Namespace) -> None:
    """Clean, enrich, split and scale the feature files."""
    datasets = _load_prepared_sets(spark, args)
    prepared = preparation.prepare_datasets(
        args.features, datasets, args.medians_from_train
    )
    _show(preparation.summarize_splits(prepared))


@command("sets", "scalers", "store")
def build_store(spark: SparkSession, args: Namespace) -> None:
    """Build the lookup table for scoring by match id from the saved sets."""
    preparation.build_store_from_prepared_sets(
        _load_prepared_sets(spark, args), FeatureStore(spark, args.store)
    )


@command("sets", "scalers", "registry", *_TRAINING_OPTIONS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Tune, evaluate and store models, starting from the saved sets."""
    registry = ModelRegistry(spark, args.registry)
    trained_models = training.train_models(
        _load_prepared_sets(spark, args),
        registry,
        _get_model_specs(args),
        args.progress,
    )
    _show(training.build_training_summary(spark, trained_models))


@command(
    "tables|data", "output", "training-only", "force", "inventory", *_TRAINING_OPTIONS
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Extract, prepare and train in one go, from the tables or from a loose data folder."""
    options = (
        args.output,
        args.training_only,
        args.force,
        _get_model_specs(args),
        args.progress,
    )
    if args.data:
        _show(
            end_to_end.documents_to_models(spark, args.data, *options, args.inventory)
        )
    elif args.inventory:
        raise ValueError("--inventory goes with --data")
    else:
        _show(end_to_end.events_to_models(spark, args.tables, *options))


@command("tables", "registry", "output", "version")
def player_market(spark: SparkSession, args: Namespace) -> None:
    """Learn and price each player's chances to score and to assist, and the fantasy score."""
    inputs = read_player_data(spark, args.tables)
    registry = ModelRegistry(spark, args.registry)
    market = run_player_market(*inputs, registry, args.output, args.version)
    _show(market.errors.sort("prediction", "split"))


@command("tables", "registry", "output")
def price_players(spark: SparkSession, args: Namespace) -> None:
    """Price the players of matches that have no result yet, with the stored player models."""
    registry = ModelRegistry(spark, args.registry)
    price_open_matches(*read_player_data(spark, args.tables), registry, args.output)


@command("registry", "release", "version", "models")
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the newest stored version of each model, with a manifest."""
    registry = ModelRegistry(spark, args.registry)
    release.export_models(registry, args.release, args.version, args.models)
    _show(release.read_manifest(spark, args.release).drop("feature_names"))


@command("release", "sets", "scalers", "registry")
def validate(spark: SparkSession, args: Namespace) -> int:
    """Compare a release with its originals, and stage them or end with a failure status."""
    registry = ModelRegistry(spark, args.registry)
    results_df = release.validate_release(
        args.release, _load_prepared_sets(spark, args), registry
    )
    _show(results_df)
    return 0 if all_passed(results_df) else 1


@command("tables", "store", "deployed", "output")
def score_requests(spark: SparkSession, args: Namespace) -> None:
    """Answer the stored, live and gateway requests."""
    serving.serve_requests(
        read_table(spark, args.tables, "prediction_requests"),
        FeatureStore(spark, args.store),
        serving.load_deployed_models(spark, args.deployed),
        args.output,
    )


@command("tables", "deployed", "output")
def score_feed(spark: SparkSession, args: Namespace) -> None:
    """Score the landed feed snapshots."""
    snapshots_df = read_table(spark, args.tables, "feed_snapshots")
    serving.serve_feed(
        snapshots_df, serving.load_deployed_models(spark, args.deployed), args.output
    )


@command("tables", "deployed", "output", "keep", "interval")
def stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Score feed snapshots as they land."""
    deployed = serving.load_deployed_models(spark, args.deployed)
    snapshots_df = stream_table(spark, args.tables, "feed_snapshots")
    job = FEED_STREAMS[args.keep](spark, args.output)
    job.start(
        snapshots_df, deployed.models, deployed.version, args.interval
    ).awaitTermination()


@command("tables", "deployed", "output", "markets", "interval")
def serve_markets(spark: SparkSession, args: Namespace) -> None:
    """Answer feed snapshots as they land, each market on its own."""
    deployed = serving.load_deployed_models(spark, args.deployed)
    snapshots_df = stream_table(spark, args.tables, "feed_snapshots")
    predictions.FeedMarkets(spark, args.output).start(
        snapshots_df,
        deployed.models,
        deployed.version,
        args.interval,
        list(args.markets),
    ).awaitTermination()


@command("tables", "store", "deployed", "output", "interval")
def stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Answer stored and live requests as they land."""
    deployed = serving.load_deployed_models(spark, args.deployed)
    predictions.RequestResponses(spark, args.output).start(
        stream_table(spark, args.tables, "prediction_requests"),
        FeatureStore(spark, args.store).read_raw(),
        deployed.models,
        deployed.version,
        args.interval,
    ).awaitTermination()


@command("data", "output", "interval")
def stream_documents(spark: SparkSession, args: Namespace) -> None:
    """Keep the feature tables current as documents land in a loose data folder, in any order."""
    job = features.SourceIngest(spark, args.output)
    job.follow_folder(args.data, args.interval).awaitTermination()


@command("tables", "output", "interval")
def stream_events(spark: SparkSession, args: Namespace) -> None:
    """Keep each match's team features current as its events land."""
    matches_df = enrich_matches(
        read_table(spark, args.tables, "season_matches"),
        read_table(spark, args.tables, "competition_seasons"),
    )
    events_df = stream_table(spark, args.tables, "match_events")
    job = features.LateEventUpsert(spark, args.output)
    job.start(events_df, matches_df, args.interval).awaitTermination()


@command("tables", "output", "interval")
def stream_clicks(spark: SparkSession, args: Namespace) -> None:
    """Log clicks as they land and keep their counts current."""
    clicks_df = stream_table(spark, args.tables, "prediction_clicks")
    for query in clicks.ClickTracker(spark, args.output).start(
        clicks_df, args.interval
    ):
        query.awaitTermination()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "matchcast", description="Half-time football predictions on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(function=handler)
        for argument in arguments:
            if argument in _OPTIONS:
                subparser.add_argument(f"--{argument}", **_OPTIONS[argument])
            elif argument in _PATH_ARGUMENTS:
                subparser.add_argument(
                    f"--{argument}", required=True, help=_PATH_ARGUMENTS[argument]
                )
            else:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for path in argument.split("|"):
                    exclusive_group.add_argument(
                        f"--{path}", help=_PATH_ARGUMENTS[path]
                    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchcast").setLevel(logging.INFO)
    try:
        return args.function(spark or build_session(), args) or 0
    except (OSError, ValueError) as error:
        log.error("%s", error)
        return 1
