"""End-to-end experiment pipeline for a raw corpus: clean, profile, train, evaluate and rank.

Each stage reads only the persisted output of earlier stages, and completed stages are skipped. To resume an
interrupted experiment, rerun it on the same workspace.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.names import folder_name
from corpuslab.models.designs import DESIGNS, Design
from corpuslab.operators.cleaning import TextTransform, examples, transform_texts
from corpuslab.operators.frames import repartition_small_scan
from corpuslab.operators.leaderboard import with_rank
from corpuslab.operators.profiling import full_profile
from corpuslab.operators.splitting import Holdout, Split, split_examples
from corpuslab.plans.cleaning import Format, Mode, clean_corpus, read_clean_sets
from corpuslab.plans.evaluation import evaluate_models
from corpuslab.plans.training import train_missing_models
from corpuslab.plans.workspace import Workspace
from corpuslab.settings import LANGUAGES, MAIN_LANGUAGE, N_CLASSES
from corpuslab.sources import files, versions
from corpuslab.sources.report import read_report, report_exists
from corpuslab.sources.schemas import LABELLED_TEXTS
from corpuslab.sources.tables import read_table

log = logging.getLogger(__name__)

STAGES = ("clean", "profile", "train", "evaluate")


class NoModelTrainedError(RuntimeError):
    """Raised when training fails for every model in an experiment."""


@dataclass(frozen=True)
class ExperimentResult:
    """Result of one run: the stages that were executed and the error for each failed model."""

    worked: list[str]
    failures: dict[str, str]


@dataclass(frozen=True)
class Experiment:
    """Train and compare ``designs`` on the posts of one ``language`` of the raw corpus at ``corpus_path``.

    ``transform`` is applied to the texts before splitting, and rows at ``generated_path`` augment the training set.
    Labels are in ``[0, n_classes)``. A workspace's class count is fixed once its split has been created.
    """

    workspace: Workspace
    corpus_path: str
    designs: Mapping[str, Design] = field(default_factory=lambda: DESIGNS)
    language: str = MAIN_LANGUAGE
    file_format: Format = Format.CSV
    generated_path: str | None = None
    transform: TextTransform | None = None
    n_classes: int = N_CLASSES

    def run(self, until: str = STAGES[-1]) -> ExperimentResult:
        """Run the unfinished stages through ``until``. Raises ``NoModelTrainedError`` if all models fail."""
        failures: dict[str, str] = {}
        train = partial(self._train, failures)
        jobs = dict(
            zip(
                STAGES, (self._clean, self._profile, train, self._evaluate), strict=True
            )
        )
        executed_stages = []
        for stage in STAGES[: STAGES.index(until) + 1]:
            if jobs[stage]():
                executed_stages.append(stage)
            log.info(
                "stage %s %s",
                stage,
                "finished" if stage in executed_stages else "was already finished",
            )
        return ExperimentResult(executed_stages, failures)

    def ranking(self) -> DataFrame:
        """Return the latest metrics and rank of each model in the saved report, with corpus and split row counts."""
        spark = self.workspace.spark
        holdout = self._split.holdout
        profile = spark.read.parquet(
            versions.current_version(spark, self.workspace.path("profile"))
        )
        per_model = read_report(spark, self.workspace.report).groupBy("model_name")
        per_model = per_model.agg(
            F.expr("count(*) AS report_rows"),
            F.expr("max_by(struct(accuracy, label_1_f1), line_id) AS latest"),
        )
        summary = per_model.select(
            "model_name",
            profile.select("total_texts").scalar().alias("n_clean"),
            F.expr(f"{holdout.train.total}L AS n_train"),
            F.expr(f"{holdout.validation.total}L AS n_validation"),
            "report_rows",
            "latest.*",
        )
        return with_rank(summary)

    @cached_property
    def _posts(self) -> DataFrame:
        datasets = read_clean_sets(
            self.workspace.spark, self.workspace.path("clean"), Mode.TRAIN
        )
        return repartition_small_scan(
            datasets.where(F.col("output") == self.language).select(
                "row_id", "text", "label"
            )
        )

    @cached_property
    def _split(self) -> Split:
        spark = self.workspace.spark
        path = self.workspace.path("holdout.json")
        posts = transform_texts(self._posts, self.transform)
        if not files.exists(spark, path):
            files.write_json(
                spark,
                path,
                asdict(split_examples(posts, n_classes=self.n_classes).holdout),
            )
        split = Split(
            examples(posts, self.n_classes),
            Holdout.from_dict(files.read_json(spark, path)),
        )
        if split.n_classes != self.n_classes:
            raise ValueError(
                f"{self.workspace.root!r} holds an experiment with {split.n_classes} classes"
            )
        return split

    def _clean(self) -> bool:
        spark = self.workspace.spark
        output_dir = self.workspace.path("clean")
        if versions.is_published(spark, f"{output_dir}/{Mode.TRAIN}"):
            return False
        languages = list(dict.fromkeys([*LANGUAGES, self.language]))
        clean_corpus(
            spark, self.corpus_path, output_dir, Mode.TRAIN, languages, self.file_format
        )
        return True

    def _profile(self) -> bool:
        if versions.is_published(self.workspace.spark, self.workspace.path("profile")):
            return False
        versions.publish_table(
            full_profile(self._posts), self.workspace.path("profile")
        )
        return True

    def _train(self, failures: dict[str, str]) -> bool:
        split = self._split
        if all(self.workspace.model(model_id).has_model() for model_id in self.designs):
            return False
        if self.generated_path:
            generated = read_table(
                self.workspace.spark, self.generated_path, LABELLED_TEXTS
            )
            split = split.with_generated(transform_texts(generated, self.transform))
        failures.update(
            train_missing_models(
                split, list(self.designs), self.workspace, self.designs
            )
        )
        if failures.keys() == self.designs.keys():
            raise NoModelTrainedError(f"no model could be trained: {failures}")
        return True

    def _evaluate(self) -> bool:
        """Evaluate only models missing from the report, so resuming after an interruption never logs duplicates."""
        spark = self.workspace.spark
        report = self.workspace.report
        model_dirs = {
            folder_name(model_id): self.workspace.model(model_id)
            for model_id in self.designs
        }
        if report_exists(spark, report):
            evaluated = (
                read_report(spark, report)
                .where(F.col("model_name").isin(*model_dirs))
                .select("model_name")
            )
            for (name,) in evaluated.distinct().collect():
                del model_dirs[name]
        models = [
            model_dir.load()
            for model_dir in model_dirs.values()
            if model_dir.has_model()
        ]
        if models:
            evaluate_models(self._split.validation, models, report, self.n_classes)
        return bool(models)
