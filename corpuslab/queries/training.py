"""Queries that train and evaluate classifiers. Every model is saved and reloaded before scoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.confusion import CONFUSION_CELLS, REPORT_METRICS
from corpuslab.models.designs import DEFAULT_DESIGN, DESIGNS
from corpuslab.models.encoder import (
    CASELESS_PRESENCE,
    TOKEN_COUNTS,
    TOKEN_PRESENCE,
    WHOLE_TEXT,
)
from corpuslab.models.exact_logistic import fit_exact_logistic
from corpuslab.models.naive_bayes import fit_naive_bayes
from corpuslab.models.schedule import Schedule
from corpuslab.models.scoring import score_margins_wide, score_posts
from corpuslab.models.stepwise import stepwise_trainer
from corpuslab.models.store import SavedModel, weights_by_name
from corpuslab.operators.balance import ClassCounts
from corpuslab.operators.cleaning import examples, filter_languages
from corpuslab.operators.evaluation import classification_report, pair_counts
from corpuslab.operators.frames import literal_frame, stack
from corpuslab.operators.splitting import (
    TRAIN,
    VALIDATION,
    split_examples,
    with_class_weight,
)
from corpuslab.plans import evaluation, stepwise_training, training
from corpuslab.plans.class_evaluation import evaluate_by_class
from corpuslab.plans.experiment import Experiment
from corpuslab.plans.workspace import Workspace
from corpuslab.queries.inputs import english_post_types, english_posts, english_split
from corpuslab.session import run_concurrently
from corpuslab.settings import POST_TYPES
from corpuslab.sources.tables import load_table, load_texts, table_path

SWEEP_MODEL_CONFIGS = (
    "logistic",
    "logistic-balanced",
    "logistic-sparse",
    "linear-svm-balanced",
    "naive-bayes",
    "forest",
    "boosted-trees",
)
# Exceeds the retention limit, so a resumed run must continue rotating the interrupted run's checkpoints.
_CHECKPOINTS_PER_RUN = 6
FINE_TUNED_CHECKPOINT = "./results/quillet-base-uncased_results/checkpoint-1000"
FINE_TUNING_STEPS = 1000


def _compare_margins(
    posts: DataFrame, models: dict[str, SavedModel], columns: list[str]
) -> DataFrame:
    """Return one row per post with a ``margin_NAME`` column per model. All ``models`` must share an encoder."""
    (encoder,) = {model.encoder for model in models.values()}
    weights = weights_by_name(posts.sparkSession, models, "model")
    return score_margins_wide(posts, weights, "model", list(models), encoder, columns)


def train_classifier(
    spark: SparkSession, data_dir: str, model_id: str = DEFAULT_DESIGN
) -> DataFrame:
    """Train a classifier on the English split and return margins and predictions for training and validation rows."""
    split = english_split(spark, data_dir)
    result = training.train_model(split, model_id, Workspace.fresh(spark, "training"))
    scores_by_subset = {
        TRAIN: result.model.score(split.train),
        VALIDATION: result.scores,
    }
    scored = stack(
        scores.withColumn("part", F.lit(subset))
        for subset, scores in scores_by_subset.items()
    )
    return scored.select("row_id", "part", "label", "margin", "prediction")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a baseline, evaluate it using only its saved artifacts, and return the row appended to the report."""
    split = english_split(spark, data_dir)
    workspace = Workspace.fresh(spark, "evaluation")
    model = training.fit_models(
        split.train, {"baseline": DESIGNS["logistic-balanced"]}, workspace
    )["baseline"]
    report_df = evaluation.evaluate_on_holdout(
        split.posts, model.path, workspace.report
    )
    return report_df.selectExpr(
        "model_name",
        "n AS n_validation",
        *CONFUSION_CELLS,
        *REPORT_METRICS,
        "use_generation",
    )


def train_model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train five linear and two tree-based models on the English split, after an unknown model ID expected to fail."""
    configs = {
        f"sweep/model-{index}": DESIGNS[name]
        for index, name in enumerate(SWEEP_MODEL_CONFIGS, start=1)
    }
    split = english_split(spark, data_dir)
    workspace = Workspace.fresh(spark, "sweep")
    return training.train_sweep(
        split, ["sweep/unknown", *configs], workspace, configs
    ).drop("error")


def rank_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all model configs on the English split, then evaluate and rank the saved models on the dev posts."""
    workspace = Workspace.fresh(spark, "ranking")
    training.train_missing_models(
        english_split(spark, data_dir), list(DESIGNS), workspace
    )
    posts = english_posts(spark, data_dir, "dev_posts")
    ranked = evaluation.evaluate_results_folder(
        posts, workspace.results, workspace.report
    ).results
    return ranked.select("model_name", "rank", "n", *CONFUSION_CELLS, *REPORT_METRICS)


def train_weighted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default model with and without class weights and return both margins for each English example."""
    split = english_split(spark, data_dir)
    base_config = DESIGNS[DEFAULT_DESIGN]
    configs = {"plain": base_config, "weighted": replace(base_config, balanced=True)}
    models = training.fit_models(
        split.train, configs, Workspace.fresh(spark, "weighting")
    )
    margins = _compare_margins(split.parts, models, ["part", "label"])
    weighted = with_class_weight(margins, split.holdout.train)
    return weighted.select(
        "row_id", "part", "label", "weight", "margin_plain", "margin_weighted"
    )


def train_with_generated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with and without generated data and evaluate both on the same real validation rows."""
    split = english_split(spark, data_dir)
    workspace = Workspace.fresh(spark, "generation")
    splits = {
        "plain": split,
        "generated": split.with_generated(
            load_table(spark, data_dir, "generated_posts")
        ),
    }

    def fit(name: str) -> SavedModel:
        configs = {name: DESIGNS["logistic-balanced"]}
        model_split = splits[name]
        return training.fit_models(
            model_split.train,
            configs,
            workspace,
            use_generation=model_split.uses_generation,
        )[name]

    results = evaluation.evaluate_models(
        split.validation, run_concurrently(spark, fit, splits), workspace.report
    )
    n_train_expr = f"if(use_generation = 1, {splits['generated'].count_train()}L, {split.count_train()}L) AS n_train"
    return results.selectExpr(
        "use_generation",
        n_train_expr,
        "n AS n_validation",
        *CONFUSION_CELLS,
        "label_1_f1",
    )


def train_language_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one classifier per language and score each dev post with the model for its language."""
    workspace = Workspace.fresh(spark, "languages")
    results = training.train_per_language(
        load_texts(spark, data_dir, "train_posts"), workspace
    )
    weights = weights_by_name(
        spark,
        {language: result.model for language, result in results.items()},
        "language",
    )
    posts = filter_languages(load_texts(spark, data_dir, "dev_posts"), list(results))
    n_train_cases = [
        F.when(F.col("language") == language, result.n_train)
        for language, result in results.items()
    ]
    n_train_col = F.coalesce(*n_train_cases, F.lit(0)).cast("bigint").alias("n_train")
    scored = score_posts(posts, weights, WHOLE_TEXT, match=["language"])
    return scored.select(
        "row_id", "language", "label", n_train_col, "margin", "prediction"
    )


def train_multilingual_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single classifier on examples from all languages and score every dev post."""
    posts = examples(load_texts(spark, data_dir, "train_posts"))
    configs = {"multilingual": DESIGNS[DEFAULT_DESIGN]}
    (model,) = training.fit_models(
        posts, configs, Workspace.fresh(spark, "multilingual"), CASELESS_PRESENCE
    ).values()
    scored = model.score(
        load_texts(spark, data_dir, "dev_posts"), ["language", "label"]
    )
    return scored.select("row_id", "language", "label", "margin", "prediction")


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multinomial naive Bayes baseline and return its logits for the English dev posts."""
    weights = fit_naive_bayes(
        examples(english_posts(spark, data_dir, "train_posts")), TOKEN_COUNTS
    )
    model = (
        Workspace.fresh(spark, "baseline")
        .model("naive-bayes")
        .save(weights, TOKEN_COUNTS)
    )
    return model.score(english_posts(spark, data_dir, "dev_posts")).drop("margin")


def fit_weighted_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-weighted logistic regression to convergence and return each English dev post's class 1 probability."""
    posts = examples(english_posts(spark, data_dir, "train_posts"))
    class_counts = ClassCounts.of(posts)
    if not class_counts.has_several:
        return literal_frame(spark, [], "row_id bigint, label int, probability double")
    model = (
        Workspace.fresh(spark, "optimum")
        .model("logistic")
        .save(fit_exact_logistic(posts, class_counts), TOKEN_PRESENCE)
    )
    scored = model.score(english_posts(spark, data_dir, "dev_posts"))
    return scored.selectExpr("row_id", "label", "1 / (1 + exp(-margin)) AS probability")


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the English split and return losses and validation metrics at five evenly spaced steps."""
    workspace = Workspace.fresh(spark, "curve")
    schedule = Schedule(stepwise_training.CURVE_POINTS, balanced=True)
    return stepwise_training.train_with_curve(
        english_split(spark, data_dir), "stepwise", workspace, schedule
    )


def train_on_schedule(
    spark: SparkSession, data_dir: str, schedule: Schedule = Schedule(balanced=True)
) -> DataFrame:
    """Train in mini-batches on real and generated data; return the log and retained checkpoints' validation metrics."""
    split = english_split(spark, data_dir).with_generated(
        load_table(spark, data_dir, "generated_posts")
    )
    return stepwise_training.train_on_schedule(
        split, "scheduled", Workspace.fresh(spark, "schedule"), schedule
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare margins on the English dev posts between an uninterrupted run and one stopped halfway and resumed."""
    posts = examples(english_posts(spark, data_dir, "train_posts"))
    workspace = Workspace.fresh(spark, "resume")
    n_steps = Schedule.epochs * Schedule().steps_per_epoch(posts.count())
    schedule = Schedule(save_every=max(n_steps // _CHECKPOINTS_PER_RUN, 1))
    stop_steps_by_run = {"unbroken": [None], "resumed": [n_steps // 2, None]}

    def train(name: str) -> SavedModel:
        for stop_after in stop_steps_by_run[name]:
            # Create a new trainer each time, so state is restored only from the saved checkpoints.
            with stepwise_trainer(posts, schedule) as trainer:
                trainer.run(workspace.model(name), stop_after)
        return workspace.model(name).load(n_steps)

    models = dict(
        zip(stop_steps_by_run, run_concurrently(spark, train, stop_steps_by_run))
    )
    return _compare_margins(
        english_posts(spark, data_dir, "dev_posts"), models, ["label"]
    )


def continue_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start each sweep model from its latest checkpoint; report English losses before and after, or a failure."""
    model_ids = sorted(
        row.model_id for row in load_table(spark, data_dir, "sweep_models").collect()
    )
    train, dev = (
        examples(english_posts(spark, data_dir, table))
        for table in ("train_posts", "dev_posts")
    )
    weights = load_table(spark, data_dir, "checkpoint_weights")
    return stepwise_training.continue_models(
        model_ids, weights, train, dev, Workspace.fresh(spark, "continued")
    )


def fine_tune_with_validation(
    spark: SparkSession, data_dir: str, checkpoint: str = FINE_TUNED_CHECKPOINT
) -> DataFrame:
    """Fine-tune a saved checkpoint and return validation loss and metrics at the start and every 100 steps.

    The batch size scales with the corpus, so a large corpus takes about 1,000 steps and about ten validation passes.
    """
    split = english_split(spark, data_dir)
    schedule = stepwise_training.FINE_TUNING
    schedule = replace(
        schedule,
        batch_size=schedule.widest_batch(split.count_train(), FINE_TUNING_STEPS),
    )
    weights = load_table(spark, data_dir, "checkpoint_weights").where(
        F.col("path") == checkpoint
    )
    return stepwise_training.fine_tune(
        split, "fine-tuned", weights, Workspace.fresh(spark, "fine-tuning"), schedule
    )


def run_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and profile the corpus, train two models, then restart to evaluate them and return the report's ranking."""
    configs = {"first": DESIGNS["logistic-balanced"], "second": DESIGNS["naive-bayes"]}
    workspace = Workspace.fresh(spark, "experiment")
    corpus_path = table_path(data_dir, "train_posts")
    Experiment(workspace, corpus_path, configs).run(until="train")
    resumed_experiment = Experiment(workspace, corpus_path, configs)
    resumed_experiment.run()
    return resumed_experiment.ranking()


def run_multiclass_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-weighted model on the four English post types; return per-class counts and validation metrics."""
    posts = english_post_types(spark, data_dir, "train_posts")
    workspace = Workspace.fresh(spark, "post-types")
    split = split_examples(posts, n_classes=len(POST_TYPES))
    model = training.train_model(
        split, "post-types", workspace, DESIGNS["logistic-balanced"]
    ).model
    return evaluate_by_class(
        posts, model.path, workspace.log("post-types", "classes"), workspace.report
    ).classes


def post_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes baseline on the four post types and return its classification report on English dev posts."""
    weights = fit_naive_bayes(
        english_post_types(spark, data_dir, "train_posts"),
        TOKEN_COUNTS,
        len(POST_TYPES),
    )
    model = (
        Workspace.fresh(spark, "type-baseline")
        .model("naive-bayes")
        .save(weights, TOKEN_COUNTS)
    )
    return classification_report(
        pair_counts(model.score(english_post_types(spark, data_dir, "dev_posts")))
    )
