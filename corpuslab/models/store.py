"""Model persistence: checkpoints are stored in ``RESULTS/NAME_results/checkpoint-STEP``, next to ``tokenizer``.

``tokenizer`` holds the encoder. A checkpoint is either a token weights table or an MLlib pipeline. Its metadata
records the model type and the number of classes.
"""

import posixpath
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions import names
from corpuslab.models.encoder import TextEncoder
from corpuslab.models.scoring import infer_classes, score_posts, score_with_each_model
from corpuslab.models.trees import score_with_pipeline
from corpuslab.operators.frames import literal_frame, stack
from corpuslab.settings import EVALUATION_STEP, N_CLASSES
from corpuslab.sources import files, versions
from corpuslab.sources.schemas import TOKEN_WEIGHTS, to_ddl, token_weights_schema


@dataclass(frozen=True)
class SavedModel:
    """A model loaded from storage. ``use_generation`` indicates whether it was trained on machine-generated rows."""

    name: str
    path: str
    fitted: DataFrame | PipelineModel
    encoder: TextEncoder
    use_generation: bool = False
    n_classes: int = N_CLASSES

    @property
    def is_token_model(self) -> bool:
        """Whether the model is a token weights table."""
        return isinstance(self.fitted, DataFrame)

    @property
    def weights(self) -> DataFrame:
        """The token weights table. Raises ``ValueError`` for a pipeline model."""
        if not self.is_token_model:
            raise ValueError(
                f"{self.path!r} is a tree ensemble and has no token weights"
            )
        return self.fitted

    def score(self, posts: DataFrame, columns: Sequence[str] = ("label",)) -> DataFrame:
        """Score ``posts`` as in ``score_posts``. Both model types return the same columns."""
        if self.is_token_model:
            return score_posts(posts, self.fitted, self.encoder, columns)
        return score_with_pipeline(
            posts, self.fitted, self.encoder, self.n_classes, columns
        )


def weights_by_name(
    spark: SparkSession, models: Mapping[str, SavedModel], model_col: str
) -> DataFrame:
    """Union the weights of all ``models``, with each model's name in ``model_col``."""
    weight_dfs = [
        model.weights.withColumn(model_col, F.lit(name))
        for name, model in models.items()
    ]
    return (
        stack(weight_dfs)
        if weight_dfs
        else literal_frame(spark, [], to_ddl(TOKEN_WEIGHTS | {model_col: "string"}))
    )


def score_with_saved_models(
    posts: DataFrame,
    models: Mapping[str, SavedModel],
    model_col: str,
    columns: Sequence[str] = ("label",),
) -> DataFrame:
    """Score ``posts`` with each saved model, as in ``score_with_each_model``.

    Token models with the same encoder and number of classes are scored in a single pass.
    """
    model_groups, scored_dfs = defaultdict(dict), []
    for name, model in models.items():
        if model.is_token_model:
            model_groups[model.encoder, model.n_classes][name] = model
        else:
            scored_dfs.append(
                model.score(posts, columns).select(F.lit(name).alias(model_col), "*")
            )
    for (encoder, _), group in (
        model_groups.items() if models else [((TextEncoder(), N_CLASSES), {})]
    ):
        weights = weights_by_name(posts.sparkSession, group, model_col)
        scored_dfs.append(
            score_with_each_model(
                posts, weights, model_col, list(group), encoder, columns
            )
        )
    return stack(scored_dfs)


def load_model(
    spark: SparkSession, checkpoint_path: str, encoder_path: str | None = None
) -> SavedModel:
    """Load the model at ``checkpoint_path`` and name it after its parent directory.

    By default, the encoder is loaded from the same parent directory. Raises ``FileNotFoundError`` if the checkpoint
    or encoder is missing or partially written.
    """
    checkpoint_path = checkpoint_path.rstrip("/")
    version = versions.current_version(spark, checkpoint_path)
    default_encoder_path = posixpath.join(
        posixpath.dirname(checkpoint_path), names.ENCODER_ENTRY
    )
    encoder = TextEncoder.load(spark, encoder_path or default_encoder_path)
    metadata = versions.read_version_metadata(spark, version)
    n_classes = metadata.get("n_classes", N_CLASSES)
    if metadata.get("is_pipeline"):
        fitted = PipelineModel.load(version)
    else:
        fitted = spark.read.schema(to_ddl(token_weights_schema(n_classes))).parquet(
            version
        )
    name = posixpath.basename(
        posixpath.dirname(files.absolute_path(spark, checkpoint_path))
    )
    return SavedModel(
        name,
        checkpoint_path,
        fitted,
        encoder,
        metadata.get("use_generation", False),
        n_classes,
    )


@dataclass(frozen=True)
class ModelFolder:
    """The directory containing one model's encoder and checkpoints."""

    spark: SparkSession
    path: str

    @classmethod
    def of(cls, spark: SparkSession, results_dir: str, model_id: str) -> Self:
        """Return the ``ModelFolder`` for ``model_id`` under ``results_dir``."""
        return cls(spark, f"{results_dir.rstrip('/')}/{names.folder_name(model_id)}")

    @property
    def encoder_path(self) -> str:
        """The path of the saved encoder."""
        return f"{self.path}/{names.ENCODER_ENTRY}"

    def checkpoint_path(self, step: int = EVALUATION_STEP) -> str:
        """Return the checkpoint path for ``step``."""
        return f"{self.path}/{names.checkpoint_name(step)}"

    def saved_steps(self) -> list[int]:
        """Return the steps of all published checkpoints in ascending order."""
        matches = (
            re.fullmatch(names.CHECKPOINT_ENTRY, name)
            for name in files.list_names(self.spark, self.path)
        )
        steps = sorted(int(match[1]) for match in matches if match)
        return [
            step
            for step in steps
            if versions.is_published(self.spark, self.checkpoint_path(step))
        ]

    def has_model(self, step: int = EVALUATION_STEP) -> bool:
        """Return whether both the checkpoint for ``step`` and the encoder are published."""
        return all(
            versions.is_published(self.spark, path)
            for path in (self.checkpoint_path(step), self.encoder_path)
        )

    def class_count(self, step: int = EVALUATION_STEP) -> int:
        """Read the number of classes from the checkpoint metadata without loading the model."""
        version = versions.current_version(self.spark, self.checkpoint_path(step))
        return versions.read_version_metadata(self.spark, version).get(
            "n_classes", N_CLASSES
        )

    def save(
        self,
        fitted: DataFrame | PipelineModel,
        encoder: TextEncoder,
        step: int = EVALUATION_STEP,
        use_generation: bool = False,
        n_classes: int = N_CLASSES,
    ) -> SavedModel:
        """Save a model and reload it. Models fitted without intermediate steps use the default evaluation step.

        ``n_classes`` is only needed for pipelines, since token weights have one column per class.
        """
        is_pipeline = isinstance(fitted, PipelineModel)
        n_classes = n_classes if is_pipeline else len(infer_classes(fitted))
        metadata = {
            "use_generation": use_generation,
            "n_classes": n_classes,
            "is_pipeline": is_pipeline,
        }
        with versions.new_version(
            self.spark, self.checkpoint_path(step), metadata
        ) as version_dir:
            if is_pipeline:
                fitted.save(version_dir)
            else:
                fitted.write.parquet(version_dir)
            encoder.save(self.spark, self.encoder_path)
        return self.load(step)

    def load(self, step: int = EVALUATION_STEP) -> SavedModel:
        """Load the model saved at ``step``."""
        return load_model(self.spark, self.checkpoint_path(step))
