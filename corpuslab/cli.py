"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.names import RESULTS_ROOT
from corpuslab.models.designs import DEFAULT_DESIGN, DESIGNS, find_design
from corpuslab.models.encoder import TOKEN_COUNTS
from corpuslab.models.schedule import Schedule
from corpuslab.models.scoring import infer_classes
from corpuslab.models.store import load_model
from corpuslab.operators import leaderboard
from corpuslab.operators.cleaning import TextTransform, examples, transform_texts
from corpuslab.operators.exploration import corpus_outline
from corpuslab.operators.splitting import Split, split_examples
from corpuslab.plans import evaluation, ingestion, stepwise_training, training
from corpuslab.plans.class_evaluation import evaluate_by_class
from corpuslab.plans.cleaning import Format, Mode, clean_corpus
from corpuslab.plans.experiment import Experiment, NoModelTrainedError
from corpuslab.plans.profiling import chart_corpus, profile_corpus, read_corpus
from corpuslab.plans.workspace import Workspace
from corpuslab.queries import (
    exploration,
    preparation,
    profiles,
    reports,
    scores,
    streams,
    vocabulary,
)
from corpuslab.queries import training as training_queries
from corpuslab.session import build_session
from corpuslab.settings import EVALUATION_STEP, MAIN_LANGUAGE, N_CLASSES, TOP_MODELS
from corpuslab.sources.csv_format import NULL_MARKERS
from corpuslab.sources.deliveries import Deliveries, stage_deliveries
from corpuslab.sources.report import read_report, start_report
from corpuslab.sources.schemas import LABELLED_TEXTS, RAW_POSTS, TABLES
from corpuslab.sources.scratch import temporary_tables
from corpuslab.sources.tables import read_table
from corpuslab.streaming.posts import (
    ClassBalanceStream,
    CleaningStream,
    ProfileStream,
    ScoringStream,
    TokenCountStream,
)
from corpuslab.streaming.scores import HourlyPredictionsStream, ModelMetricsStream

type Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

QUERIES = {
    name: function
    for module in (
        preparation,
        exploration,
        profiles,
        vocabulary,
        training_queries,
        scores,
        reports,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_STREAMS = {
    "clean": CleaningStream,
    "class-balance": ClassBalanceStream,
    "profile": ProfileStream,
    "token-counts": TokenCountStream,
    "hourly-predictions": HourlyPredictionsStream,
}
_ARGUMENTS = {
    "deliveries": {"help": "a folder of CSV files, or a Parquet table (path, content)"},
    "corpus": {"help": "a Parquet or CSV file or folder of posts"},
    "dev_corpus": {"help": "further posts that are only measured"},
    "exported": {
        "help": "a table (path, token, weight_0, weight_1, ...) of saved checkpoints"
    },
    "model_ids": {"nargs": "+", "metavar": "model_id"},
    "arrivals": {"help": "the folder that Parquet files arrive in"},
    "output": {"help": "the folder to write to"},
    "workspace": {"help": "the folder for saved models, logs and the report"},
    "results": {"help": "a folder of saved models"},
    "checkpoint": {"help": "a saved model's checkpoint-STEP folder"},
    "report": {
        "help": "the evaluation report: a Parquet folder, or one file whose name ends in .csv"
    },
    "new_report": {"help": "the report to create, in either format"},
    "data_dir": {"help": "a folder with the tables NAME.parquet"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "stream": {"choices": list(_STREAMS)},
    "--dev": {
        "action": "store_true",
        "help": "write the dev sets; wins over --by-label",
    },
    "--by-label": {
        "action": "store_true",
        "help": "write each language's positive and negative sets",
    },
    "--format": {"type": Format, "choices": list(Format), "default": Format.CSV},
    "--language": {"help": "use only the posts of this language"},
    "--model": {
        "help": "the name to save the model under; by default that of its design"
    },
    "--design": {"choices": list(DESIGNS), "default": DEFAULT_DESIGN},
    "--classes": {
        "type": int,
        "default": N_CLASSES,
        "help": "the number of classes; labels count from 0",
    },
    "--report": {"help": "an evaluation report to append the result to"},
    "--models": {"nargs": "+", "default": list(DESIGNS), "metavar": "DESIGN"},
    "--epochs": {"type": int, "default": Schedule.epochs},
    "--batch-size": {
        "type": int,
        "default": Schedule.batch_size,
        "help": "rows per step",
    },
    "--learning-rate": {"type": float},
    "--lanes": {
        "type": int,
        "default": Schedule.lanes,
        "help": "model copies that take steps side by side",
    },
    "--merges-per-epoch": {
        "type": int,
        "default": Schedule.merges_per_epoch,
        "help": "how often they are merged",
    },
    "--exported": {
        "metavar": "TABLE",
        "help": "a table of weights that lists the checkpoint under its path",
    },
    "--root": {
        "default": RESULTS_ROOT,
        "help": "the folder that the exported paths start with",
    },
    "--log-every": {"type": int, "default": Schedule.log_every, "metavar": "STEPS"},
    "--save-every": {"type": int, "default": Schedule.save_every, "metavar": "STEPS"},
    "--generated": {
        "metavar": "PATH",
        "help": "machine-written examples to add to the training rows",
    },
    "--transform": {
        "metavar": "SQL",
        "help": 'rewrite the texts first, for example "lower(text)"',
    },
    "--balanced": {
        "action": "store_true",
        "help": "weigh the loss so that all classes count the same",
    },
    "--encoder": {"help": "the saved text encoder, if it is not beside the checkpoint"},
    "--held-out": {
        "action": "store_true",
        "help": "the corpus is the training corpus; use its validation rows",
    },
    "--step": {"type": int, "default": EVALUATION_STEP},
    "--every": {
        "help": 'keep running and look for new files at this interval, such as "1 minute"'
    },
    "-k": {
        "type": int,
        "default": TOP_MODELS,
        "help": "how many best and worst rows to list",
    },
}
_READ_ARGS = ("--language", "--transform")
_TRAINING_ARGS = ("corpus", "workspace", *_READ_ARGS, "--generated")
_SCHEDULE_ARGS = (
    "--epochs",
    "--batch-size",
    "--learning-rate",
    "--log-every",
    "--balanced",
    "--lanes",
    "--merges-per-epoch",
)
_STEPWISE_TRAINING_ARGS = (*_TRAINING_ARGS, "--model", *_SCHEDULE_ARGS)
_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_command(name: str, *arg_names: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, arg_names
        return job

    return register


def _build_text_transform(args: argparse.Namespace) -> TextTransform | None:
    return (lambda text: F.expr(args.transform)) if args.transform else None


def _build_schedule(
    args: argparse.Namespace, defaults: Schedule = Schedule()
) -> Schedule:
    overrides = {
        name: value
        for name, value in vars(args).items()
        if name in asdict(defaults) and value is not None
    }
    return replace(defaults, **overrides)


def _load_labelled_posts(
    spark: SparkSession, args: argparse.Namespace, path: str | None = None
) -> DataFrame:
    posts_df = read_corpus(
        spark, path or args.corpus, args.language, LABELLED_TEXTS
    ).select(*LABELLED_TEXTS)
    return transform_texts(posts_df, _build_text_transform(args))


def _split(
    spark: SparkSession, args: argparse.Namespace, n_classes: int = N_CLASSES
) -> Split:
    split = split_examples(
        _load_labelled_posts(spark, args), n_classes=getattr(args, "classes", n_classes)
    )
    if not args.generated:
        return split
    return split.with_generated(
        transform_texts(
            read_table(spark, args.generated, LABELLED_TEXTS),
            _build_text_transform(args),
        )
    )


@_register_command("validate", "deliveries")
def _validate(spark, args):
    """Report which delivered CSV files are invalid and why."""
    return stage_deliveries(spark, args.deliveries, Deliveries.verdicts)


@_register_command("ingest", "deliveries", "output")
def _ingest(spark, args):
    """Ingest delivered CSV files into one typed table, and list the rejected files."""
    return ingestion.ingest_deliveries(spark, args.deliveries, args.output).rejected


@_register_command("clean-deliveries", "deliveries", "output", "--format")
def _clean_deliveries(spark, args):
    """Clean delivered CSV files and write the train and dev sets."""
    return ingestion.clean_deliveries(
        spark, args.deliveries, args.output, file_format=args.format
    ).accepted


@_register_command("clean", "corpus", "output", "--dev", "--by-label", "--format")
def _clean(spark, args):
    """Clean a raw corpus and write the resulting datasets."""
    mode = Mode.from_flags(args.dev, args.by_label)
    cleaned_df = clean_corpus(
        spark, args.corpus, args.output, mode, file_format=args.format
    )
    group_keys = ["language", "polarity"] if mode is Mode.BY_LABEL else ["output"]
    return cleaned_df.groupBy(group_keys).count().orderBy(group_keys)


@_register_command("explore", "corpus")
def _explore(spark, args):
    """Count a raw corpus's rows, non-missing values, labels and languages."""
    return corpus_outline(
        read_table(spark, args.corpus, RAW_POSTS, NULL_MARKERS)
    ).orderBy("section", "position")


@_register_command("profile", "corpus", "--language")
def _profile(spark, args):
    """Profile a corpus's text lengths, markup, emoji and tokens."""
    return profile_corpus(spark, args.corpus, args.language)


@_register_command("charts", "corpus", "output", "--language")
def _charts(spark, args):
    """Write the data for a corpus's overview charts."""
    return chart_corpus(spark, args.corpus, args.output, args.language).orderBy(
        "section", "position"
    )


@_register_command("train", *_TRAINING_ARGS, "--model", "--design", "--classes")
def _train(spark, args):
    """Train, save and validate one classifier."""
    split = _split(spark, args)
    workspace = Workspace(spark, args.workspace)
    return training.train_model(
        split, args.model or args.design, workspace, DESIGNS[args.design]
    ).metrics


@_register_command(
    "train-stepwise", *_STEPWISE_TRAINING_ARGS, "--save-every", "--classes"
)
def _train_stepwise(spark, args):
    """Train a classifier in mini-batches, resuming if interrupted, and add its latest checkpoints to the report."""
    split = _split(spark, args)
    workspace = Workspace(spark, args.workspace)
    schedule = _build_schedule(args)
    return stepwise_training.train_on_schedule(
        split, args.model or "stepwise", workspace, schedule
    ).orderBy("step")


@_register_command("curve", *_STEPWISE_TRAINING_ARGS, "--classes")
def _curve(spark, args):
    """Train a classifier in mini-batches, and show its losses and validation metrics per epoch."""
    split = _split(spark, args)
    workspace = Workspace(spark, args.workspace)
    return stepwise_training.train_with_curve(
        split, args.model or "curve", workspace, _build_schedule(args)
    )


@_register_command(
    "fine-tune",
    *_STEPWISE_TRAINING_ARGS,
    "checkpoint",
    "--exported",
    "--encoder",
    "--save-every",
)
def _fine_tune(spark, args):
    """Fine-tune from a checkpoint, recording validation metrics at every logging step."""
    if args.exported:
        exported_df = read_table(spark, args.exported, TABLES["checkpoint_weights"])
        weights_df = exported_df.where(F.col("path") == args.checkpoint)
        encoder = TOKEN_COUNTS
        if weights_df.isEmpty():
            raise FileNotFoundError(
                f"{args.exported!r} has no checkpoint {args.checkpoint!r}"
            )
    else:
        base_model = load_model(spark, args.checkpoint, args.encoder)
        weights_df = base_model.weights
        encoder = base_model.encoder
    split = _split(spark, args, len(infer_classes(weights_df)))
    workspace = Workspace(spark, args.workspace)
    schedule = _build_schedule(args, stepwise_training.FINE_TUNING)
    return stepwise_training.fine_tune(
        split, args.model or "fine-tuned", weights_df, workspace, schedule, encoder
    )


@_register_command(
    "continue",
    "corpus",
    "dev_corpus",
    "exported",
    "workspace",
    "model_ids",
    "--root",
    *_READ_ARGS,
    *_SCHEDULE_ARGS,
)
def _continue(spark, args):
    """Resume training several models from their latest exported checkpoints, and show losses before and after."""
    exported_df = read_table(spark, args.exported, TABLES["checkpoint_weights"])
    n_classes = len(infer_classes(exported_df))
    train_df, dev_df = (
        examples(_load_labelled_posts(spark, args, path), n_classes)
        for path in (args.corpus, args.dev_corpus)
    )
    workspace = Workspace(spark, args.workspace)
    schedule = _build_schedule(args, stepwise_training.FURTHER_TRAINING)
    return stepwise_training.continue_models(
        args.model_ids,
        exported_df,
        train_df,
        dev_df,
        workspace,
        schedule,
        results_dir=args.root,
    )


@_register_command("sweep", *_TRAINING_ARGS, "--models", "--classes")
def _sweep(spark, args):
    """Train several classifiers on the same split, reusing any that are already saved."""
    return training.train_sweep(
        _split(spark, args), args.models, Workspace(spark, args.workspace)
    ).orderBy("model_id")


@_register_command("predict", "corpus", "checkpoint", *_READ_ARGS, "--encoder")
def _predict(spark, args):
    """Score every post with a saved classifier."""
    posts_df = transform_texts(
        read_corpus(spark, args.corpus, args.language), _build_text_transform(args)
    )
    return load_model(spark, args.checkpoint, args.encoder).score(posts_df, [])


@_register_command(
    "evaluate", "corpus", "checkpoint", "report", *_READ_ARGS, "--encoder"
)
def _evaluate(spark, args):
    """Evaluate a saved classifier on the held-out rows of its corpus, and append the result to the report."""
    return evaluation.evaluate_on_holdout(
        _load_labelled_posts(spark, args), args.checkpoint, args.report, args.encoder
    )


@_register_command(
    "evaluate-classes",
    "corpus",
    "checkpoint",
    "output",
    *_READ_ARGS,
    "--encoder",
    "--report",
)
def _evaluate_classes(spark, args):
    """Write a saved classifier's confusion matrix and per-class metrics, for any number of classes."""
    result = evaluate_by_class(
        _load_labelled_posts(spark, args),
        args.checkpoint,
        args.output,
        args.report,
        args.encoder,
    )
    return result.report.orderBy("entry")


@_register_command(
    "evaluate-sweep",
    "corpus",
    "results",
    "report",
    *_READ_ARGS,
    "--held-out",
    "--step",
    "-k",
    "--classes",
)
def _evaluate_sweep(spark, args):
    """Evaluate every saved model on a labelled corpus, and list the report's best and worst rows."""
    posts_df = _load_labelled_posts(spark, args)
    posts_df = (
        split_examples(posts_df, n_classes=args.classes).validation
        if args.held_out
        else posts_df
    )
    result = evaluation.evaluate_results_folder(
        posts_df, args.results, args.report, args.step, args.k, args.classes
    )
    return result.leaderboard


@_register_command("convert-report", "report", "new_report")
def _convert_report(spark, args):
    """Convert a report from Parquet to a single CSV file, or vice versa."""
    start_report(read_report(spark, args.report), args.new_report)
    return read_report(spark, args.new_report).orderBy("line_id")


@_register_command("rank", "report", "-k")
def _rank(spark, args):
    """List the report rows with the highest and lowest accuracy."""
    return leaderboard.best_and_worst(read_report(spark, args.report), args.k)


@_register_command("compare", "report")
def _compare(spark, args):
    """Compare the report's models by mean positive-class F1."""
    return leaderboard.compare_by_f1(read_report(spark, args.report)).orderBy(
        "mean_f1", ascending=False
    )


@_register_command("experiment", *_TRAINING_ARGS, "--models", "--format", "--classes")
def _experiment(spark, args):
    """Clean, profile, train, evaluate and rank, skipping completed stages."""
    designs = {name: find_design(name) for name in args.models}
    workspace = Workspace(spark, args.workspace)
    language = args.language or MAIN_LANGUAGE
    experiment = Experiment(
        workspace,
        args.corpus,
        designs,
        language,
        args.format,
        args.generated,
        _build_text_transform(args),
        args.classes,
    )
    experiment.run()
    return experiment.ranking()


@_register_command("stream", "stream", "arrivals", "output", "--every")
def _stream(spark, args):
    """Incrementally update an output table as new files arrive."""
    return _STREAMS[args.stream](spark, args.output).run(args.arrivals, args.every)


@_register_command(
    "stream-predict", "arrivals", "checkpoint", "output", "--language", "--every"
)
def _stream_predict(spark, args):
    """Score incoming posts with a saved classifier."""
    job = ScoringStream.of_checkpoint(
        spark, args.output, args.checkpoint, language=args.language or MAIN_LANGUAGE
    )
    return job.run(args.arrivals, args.every)


@_register_command(
    "stream-evaluate", "arrivals", "corpus", "output", *_READ_ARGS, "--every"
)
def _stream_evaluate(spark, args):
    """Update each model's metrics on a labelled corpus as new scores arrive."""
    return ModelMetricsStream(
        spark, args.output, _load_labelled_posts(spark, args)
    ).run(args.arrivals, args.every)


@_register_command("query", "query", "data_dir")
def _query(spark, args):
    """Run a predefined query against a data directory."""
    return QUERIES[args.query](spark, args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="corpuslab", description="Prepare, profile, classify and evaluate texts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to print without --save"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("corpuslab").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_tables(spark):
        try:
            result_df = args.job(spark, args)
        except (
            FileNotFoundError,
            FileExistsError,
            ValueError,
            NoModelTrainedError,
        ) as error:
            print(f"corpuslab: {error}", file=sys.stderr)
            return 1
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.rows, truncate=False)
    return 0
