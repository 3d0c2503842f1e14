import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from exospark.llm.queries import get_training_encoder
from exospark.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def corpus_texts(folder) -> dict[int, str]:
    """Return the texts of the small corpus, keyed by document id."""
    return dict(
        zip(
            *pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def large_folder() -> str:
    """Return the path to a corpus with enough labels for a holdout set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def encoder():
    return get_training_encoder()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
