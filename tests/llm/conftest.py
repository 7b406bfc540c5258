import os
from collections.abc import Callable

import pandas as pd
import pytest
from tokenizers import Tokenizer

from corpuslab.llm.tokenizer import DEFAULT_FILE, END_ID, Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return load_vocabulary(spark)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole document in one call and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    documents = pd.read_parquet(f"{sample_dir}/documents.parquet")
    return dict(zip(documents.doc_id, documents.text))


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/labels.parquet")
