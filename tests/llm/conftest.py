import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of vocabulary files.", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]
