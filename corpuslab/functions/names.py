"""The layout of a results folder: ``ROOT/MODEL_results/checkpoint-STEP`` beside ``ROOT/MODEL_results/tokenizer``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULTS_ROOT = "./results"
RESULTS_SUFFIX = "_results"
LOGS_SUFFIX = "_logs"
ENCODER_ENTRY = "tokenizer"
CHECKPOINT_ENTRY = r"checkpoint-([0-9]{1,9})"


def folder_name(model_id: str, suffix: str = RESULTS_SUFFIX) -> str:
    """Return a model's directory name, which also identifies it in reports."""
    return model_id.replace("/", "-") + suffix


def checkpoint_name(step: int) -> str:
    """Return the name of the checkpoint saved after ``step`` training steps."""
    return f"checkpoint-{step}"


def model_name_of_id(model_id: Column | str) -> Column:
    """Convert a column of model ids to directory names, matching ``folder_name``."""
    return F.concat(F.translate(model_id, "/", "-"), F.lit(RESULTS_SUFFIX))


def _extract_path_part(path: Column | str, root: str, group: int) -> Column:
    pattern = rf"\A{re.escape(root.rstrip('/'))}/([^/]+)/([^/]+)\z"
    return F.nullif(F.regexp_extract(path, pattern, group), F.lit(""))


def extract_model_name(path: Column | str, root: str = RESULTS_ROOT) -> Column:
    """Extract ``MODEL`` from ``root/MODEL/ENTRY``, or return null if the path does not match exactly."""
    return _extract_path_part(path, root, 1)


def extract_entry_name(path: Column | str, root: str = RESULTS_ROOT) -> Column:
    """Extract ``ENTRY`` from ``root/MODEL/ENTRY``, or return null if the path does not match exactly."""
    return _extract_path_part(path, root, 2)


def checkpoint_step(entry: Column | str) -> Column:
    """Parse the step from ``checkpoint-STEP``, or return null if the entry name does not match exactly."""
    return F.regexp_extract(entry, rf"\A{CHECKPOINT_ENTRY}\z", 1).try_cast("int")
